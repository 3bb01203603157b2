"""Runnable jobs.  Each job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs that must
persist their result write it under the shared output root (see ``spendlens.session``)
and return the written table."""
