"""Readers for the service's tables and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salestally.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the service's Parquet tables with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_lines")


def stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_points")


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_catalog")


def item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_prices")


def item_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_lookups")


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """List folders with at most one listing task per core while a table is opened.

    Spark lists a partitioned table when it is read, in a job with one task
    per folder up to ``spark.sql.sources.parallelPartitionDiscovery.parallelism``
    (10,000 unless set). A store partitioned by day has a folder per
    measurement and day, and starting a task per folder costs far more than
    listing it; one task per core lists them all in a single wave.
    """
    cores = spark.sparkContext.defaultParallelism
    previous = spark.conf.get(_LISTING_PARALLELISM, None)
    current = int(previous) if previous else 10_000
    if current <= cores:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM, str(cores))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_LISTING_PARALLELISM)
        else:
            spark.conf.set(_LISTING_PARALLELISM, previous)


_OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_folders(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task of a partitioned write keep so many folders open, so that it needn't hold and sort its rows first.

    Every open folder has a write buffer of its own, so this is for tables with very few folders.
    """
    previous = spark.conf.get(_OPEN_FOLDERS, None)
    spark.conf.set(_OPEN_FOLDERS, str(folders))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_OPEN_FOLDERS)
        else:
            spark.conf.set(_OPEN_FOLDERS, previous)


def read_folders(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a (partitioned) Parquet folder with a fixed schema; see :func:`listing_per_core`."""
    with listing_per_core(spark):
        return spark.read.schema(schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """A path in whatever storage its scheme names, for listing and small files."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at storage all
    executors can reach. Jobs never fall back to a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/salestally/{job}-{uuid.uuid4().hex[:12]}"
