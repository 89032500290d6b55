"""Structured Streaming jobs that process new files in a table's folder.

Each job takes ``(spark, data_dir, output_dir, pace)``. By default it processes all available files,
stops, and returns its output table. Rerunning with the same output folder resumes from the
checkpoint. The jobs use no watermarks, because late-arriving rows must never be dropped.
"""
