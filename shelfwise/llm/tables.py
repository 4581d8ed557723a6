"""Reading the corpus tables, and storing the intermediate tables of multi-step jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_work_dir

# Removes the shuffle files of a finished query; its result is stored by then.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of corpus tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def set_aside(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Renames columns that begin with an underscore, which leaves such names to a step's own columns.

    Returns the new names with the old ones, for ``withColumnsRenamed`` at the end.
    """
    start = "held"
    while any(c.lower().startswith(start) for c in df.columns):
        start += "x"
    back = {start + c: c for c in df.columns if c.startswith("_")}
    return df.withColumnsRenamed({old: new for new, old in back.items()}), back


class Stages:
    """Stores the steps of one job run under the cluster's shared folder.

    A stored step cuts the lineage: executors lost later never force the steps
    before it to run again, and its shuffle files can go at once.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_work_dir(spark, job)

    def store(self, df: DataFrame, step: str) -> DataFrame:
        path = f"{self.folder}/{step}"
        with shuffle_files_removed(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, each finished query drops its shuffle files instead of waiting for garbage collection."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
