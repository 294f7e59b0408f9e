"""Tables that a job writes and reads again, in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.session import scratch_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The plan after this point starts from files, so a lost executor costs only the tasks
    that it ran, and a table that is read several times is computed once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 1 << 23) -> Iterator[None]:
    """What runs inside reads a few rows at a time and hands them to Python in batches of about ``most_bytes``, for rows that are megabytes long."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": most_bytes, "spark.sql.parquet.columnarReaderBatchSize": 4}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def cut(df: DataFrame) -> DataFrame:
    """``staged`` for a narrow table inside an iteration. Unlike a checkpoint, which runs the last
    step twice, it runs each step once, and tasks that have no rows leave no file to read."""
    return staged(df, "step")


def few_or_shuffled(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A stored table of ids, at most two to a row, marked for broadcasting if it has at most ``most`` rows.

    Joined with texts, a larger table leaves Spark to shuffle both sides.
    """
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids
