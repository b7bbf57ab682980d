"""Jobs over the stored tables: each takes (spark, folder) and returns its result DataFrame.

``folder`` holds the Parquet tables (``sensor_messages.parquet`` and so on).
Jobs that write (tables, rejects, alert files) write into a fresh folder under
the session's ``spark.checkpoint.dir`` and return what they read back.
"""
