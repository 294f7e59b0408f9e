"""Reading the trace store: every table by name from a folder or a catalog schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder).

    Known tables are read with their declared schema so no inference pass runs and
    column types never drift between files.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TraceStore:
    """The tables of one store folder, read lazily by attribute: ``store.otel_spans``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
