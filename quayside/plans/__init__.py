"""End-to-end jobs and reports over a folder of named Parquet tables.

Every function here takes ``(spark, tables_dir)`` (plus job parameters) and
returns a DataFrame, so it can be scheduled as a job or queried as a report.
"""
