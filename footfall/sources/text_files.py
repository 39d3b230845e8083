"""Store records delivered as text files.

``spark.read.text`` is the reader: it splits large files across tasks,
reads gzip (``.gz``) transparently, accepts globs such as
``landing/*/*``, and skips names starting with '_' or '.' (temporary and
partial copies, ``_SUCCESS`` markers). Its line reader ends a line at LF,
CRLF or a lone CR, so the terminators never become part of a line.

A byte-order mark is an encoding artifact, not data, so one leading U+FEFF
is removed from a line (a file's first line, or a line that follows
files concatenated without stripping their marks).

The CSV reader is deliberately not used: it honours quotes and drops rows
with extra fields, whereas store lines split at every comma and may carry
extra fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import strip_byte_order_mark


def read_store_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of every visible file under ``path`` (a file, folder or glob) as ``value``.

    Adds ``file_path``, the file each line came from, taken from the scan's
    metadata column so it costs nothing extra.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    return raw.select(
        strip_byte_order_mark(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("file_path"),
    )
