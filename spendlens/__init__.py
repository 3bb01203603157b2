"""spendlens: cloud-spend analytics, next-hour cost forecasting and forecast monitoring on Spark.

The package is a set of DataFrame-to-DataFrame operators (``spendlens.operators``),
scalar column helpers (``spendlens.functions``), readers and writers
(``spendlens.sources``), runnable jobs that compose them over a folder of tables
(``spendlens.plans``) and Structured Streaming twins of the online jobs
(``spendlens.streaming``).
"""

__version__ = "0.1.0"
