"""Whole jobs: each reads the input tables from a folder, runs one question and returns its answer.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
input (``flight_lines``, ``ontime_raw``, ``archive_files``, ``trip_requests``,
``watchlists``, ``result_writes``). Files a job must store (reports, result
tables, quarantines, stream checkpoints) go below the shared folder named by
the session's ``spark.checkpoint.dir``, in a folder of the current application.
"""
