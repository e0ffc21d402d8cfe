"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

The input tables are listed in `vigilake.sources.tables` and are never modified. Queries that run a
job use isolated zones in the shared scratch folder, so they act as a dry run of that job.
"""
