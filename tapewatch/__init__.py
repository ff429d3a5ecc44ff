"""tapewatch: market-surveillance jobs on Spark.

Order books are rebuilt from order logs and depth feeds, scored for spoofing,
stress-tested under perturbation scenarios, and cross-checked against
wash-trading rings found in the trade graph. Every job is a function from
DataFrames to DataFrames; the ``run_*`` functions bind them to a folder of
Parquet tables.
"""

__all__ = ["config", "session", "tables"]
