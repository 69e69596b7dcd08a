"""Readers and writers: raw tables, delimited files, document collections, reports."""
