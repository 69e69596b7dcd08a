"""Multi-output batch jobs that store reports and tables."""
