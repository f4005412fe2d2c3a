"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Modules group the jobs by domain; where a job's result can be stated in
plain SQL, the module keeps that SQL beside the job as ``<NAME>_SQL`` so the
tests can check the Spark plan against an independent engine.
"""
