"""clicktrail: clickstream ETL and analytics as Spark DataFrame jobs.

Raw click rows (typed rows, landed CSV lines or a message feed) are cleaned,
deduplicated and enriched, then aggregated into regional, device, user and
daily reports and published as partitioned Parquet and CSV. The caller owns
the SparkSession; every function takes DataFrames or paths and returns lazy
DataFrames, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
