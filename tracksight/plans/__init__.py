"""End-to-end jobs.

Functions named ``*_job`` take a ``SparkSession`` and the folder that holds
the input tables (``api_requests.parquet``, ``account_snapshots.parquet``,
...) and return the job's result as a DataFrame.  The other functions are the
DataFrame-level pipelines the jobs are made of.
"""
