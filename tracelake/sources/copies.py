"""Removing repeated rows from the tables of a trace location for good.

Exporters retry, so a store fills up with copies that inflate every count. Rows are first told apart by a
hash, which is all that is shuffled of them. Only rows whose hash seems to occur again are then shuffled and compared
in full, and only days that hold copies are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.operators.relational import possible_matches
from tracelake.session import cut_lineage
from tracelake.sources import store

CLEANUP_SCHEMA = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"


def comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` in a form that can be grouped: maps, at any depth, become their entries in order of the keys."""
    if isinstance(kind, T.MapType):
        entries = F.transform(
            F.map_entries(value),
            lambda e: F.struct(comparable(e["key"], kind.keyType).alias("key"), comparable(e["value"], kind.valueType).alias("value")),
        )
        return F.sort_array(entries)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda e: comparable(e, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def with_identity(rows: DataFrame, version: str | None = None) -> DataFrame:
    """``rows`` with ``_hash``, a hash of all columns but ``version``."""
    return rows.withColumn("_hash", F.xxhash64(*_values(rows, version)))


def _values(rows: DataFrame, version: str | None) -> list[Column]:
    return [comparable(F.col(f.name), f.dataType).alias(f"_{k}") for k, f in enumerate(rows.schema.fields) if f.name != version]


def repeated_hashes(rows: DataFrame, version: str | None = None) -> DataFrame:
    """The hashes (day, _hash) that several rows of one day share."""
    found = with_identity(rows, version).groupBy("day", "_hash").agg(F.count(F.lit(1)).alias("n"))
    return found.where("n > 1 and day is not null").select("day", "_hash")


def without_copies(rows: DataFrame, repeated: DataFrame, version: str | None = None) -> DataFrame:
    """``rows`` with one row of each group that is equal in all columns but ``version``: the one with its greatest value.

    NULL equals NULL and NaN equals NaN, maps are equal whatever the order of their entries, and arrays only in the same order.
    ``repeated`` comes from ``repeated_hashes``; nearly all other rows pass without a comparison or a shuffle.
    """
    hashed = possible_matches(with_identity(rows, version), repeated, "_hash")
    single = hashed.where(~F.col("_possible")).select(*rows.columns)
    newest = F.struct(F.col(version)) if version else F.lit(True)
    compared = hashed.where("_possible").groupBy(*_values(rows, version))
    return single.unionByName(compared.agg(F.max_by(F.struct(*rows.columns), newest).alias("row")).select("row.*"))


def remove_copies(spark: SparkSession, loc: store.TraceLocation) -> DataFrame:
    """Remove repeated rows from the four tables of a location; return the row counts of each.

    Spans that differ in ``ingest_time`` only are copies too, and the newest stays. Conflicting versions of a span all stay.
    Each table is replaced day by day (see ``store.replace_days``), so a rerun after a failure finishes the job, and
    a further one removes nothing. Rows without a day stay as they are.
    """
    report = []
    for signal, table in store.SIGNAL_TABLES.items():
        name = loc.table(table)
        store.finish_replacements(spark, name)
        rows, version = spark.table(name), "ingest_time" if signal == "spans" else None
        before = rows.count()
        repeated = cut_lineage(repeated_hashes(rows, version))
        days = [r["day"] for r in repeated.select("day").distinct().collect()]
        if days:
            store.replace_days(spark, name, without_copies(rows.where(F.col("day").isin(days)), repeated, version), days)
        after = spark.table(name).count()
        report.append((signal, before, before - after, after))
    return spark.createDataFrame(report, CLEANUP_SCHEMA)
