"""Raw basket files: JSON-lines text named ``YYYYMMDD_transactions.json``.

Feeds deliver one text file per day; each line is meant to be one basket.
These readers turn such files into the lines shape every load works on,
``source_file, value, landed_at``: the file's full path, the line's text
and the file's modification time as its landing time. Both come from the
file source's hidden ``_metadata`` column, so nothing is listed or read on
the driver and many files are read in one distributed scan.

Spark's text reader splits lines at ``\\n``, ``\\r\\n`` and ``\\r`` and keeps
blank lines as empty values, which the classification then rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _line_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ]


def read_basket_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of landed basket files (files, folders or globs) as ``source_file, value, landed_at``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(*_line_columns())


def files_limit(files_per_batch: int | None) -> dict[str, int]:
    """The file stream's option for at most so many new files in a batch; None sets no limit."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def stream_basket_files(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the lines of basket files as they land in ``landing_dir``."""
    return spark.readStream.options(**files_limit(files_per_batch)).text(landing_dir).select(*_line_columns())
