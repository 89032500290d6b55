"""Read and write web archives in the WARC format (ISO 28500), uncompressed or gzipped per record.

Tasks open the files directly, so archives must be on a file system supported by both PyArrow and
Spark: a shared mount, HDFS, S3 or GCS.
"""
