"""Named queries. Each takes a SparkSession and the directory of raw Parquet tables, and returns a DataFrame.

Queries that run a job write to a temporary warehouse in the shared scratch folder and read the result back.
To write to persistent storage, call the job in ``vitrine.jobs`` or ``vitrine.streaming`` directly.
"""
