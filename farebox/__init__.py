"""farebox: batch and streaming analytics over taxi trip records on Apache Spark.

The library reads a month of trip records (Parquet) and a zone lookup (CSV or
Parquet), and builds reports, data-quality checks, approximate summaries,
streaming jobs and models as Spark DataFrame plans.  Every function returns a
lazy DataFrame, so Catalyst can prune columns, push filters into the scan and
choose join strategies; actions happen only in the job layer.
"""

__version__ = "0.1.0"
