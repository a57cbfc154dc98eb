"""End-to-end jobs over the input tables.

Each job takes ``(spark, folder)`` -- a session and the folder holding the
Parquet tables -- and returns a DataFrame; nothing is collected.
"""
