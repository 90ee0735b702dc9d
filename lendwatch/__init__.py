"""lendwatch: credit-portfolio, order-book and database-telemetry analytics on Spark.

Every job is a plain function from DataFrames to DataFrames built from
built-in Spark SQL expressions, so Catalyst plans it and the work runs in
the executors.  ``lendwatch.plans`` holds the named jobs that read a folder
of Parquet extracts; ``lendwatch.operators`` holds the reusable operators
they are made of.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
