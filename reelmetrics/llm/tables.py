"""Intermediate tables in the shared folder, and the source tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.sources.sinks import delete_own, shared_dir
from reelmetrics.sources.tables import read_plain


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_plain(spark, source_dir, "documents")


#: Shuffle files of a query are deleted as soon as its result is written, and Python gets
#: texts in small batches, which stand in the memory of both sides several times.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def written(df: DataFrame) -> DataFrame:
    """Write a table once under the shared folder and read it back.

    Later stages then start from files that outlive any executor, Spark knows
    the table's true size when it chooses a join, and local disks are free again.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def interim(df: DataFrame) -> Iterator[DataFrame]:
    """``written``, for a table that is deleted when the block ends."""
    table = written(df)
    try:
        yield table
    finally:
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            delete_own(df.sparkSession, folder)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores in front until no column of ``df`` has them."""
    taken = {c.lower() for c in df.columns}
    return [next(n for k in range(len(taken) + 1) if (n := "_" * k + name).lower() not in taken) for name in names]
