"""Operators for building language-model training data from raw documents.

Every operator takes and returns DataFrames. Intermediate tables that several
steps read go below ``spark.checkpoint.dir``, so a lost executor never costs
more than the tasks it was running.
"""
