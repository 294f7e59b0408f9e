"""The trace store as catalog tables: appends, listing, dropping, deletes and backfill.

A location is a catalog schema plus a table prefix; it holds four day-partitioned
Parquet tables, ``<prefix>_otel_spans``, ``_otel_logs``, ``_otel_metrics`` and
``_otel_annotations``, created on first write with their declared schemas.

Deletes rewrite only the day partitions that hold affected rows: survivors of those days
are staged in a table of their own, written back with a dynamic partition overwrite, and
days left without rows are dropped with ``ALTER TABLE ... DROP PARTITION``. A staged table is
marked once it is complete. If a run fails while it writes the days back, the next append, delete or
clean-up of the table first completes that step, so no row is lost. A rerun after success
deletes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.session import cut_lineage

SIGNAL_TABLES = {
    "spans": "otel_spans",
    "logs": "otel_logs",
    "metrics": "otel_metrics",
    "annotations": "otel_annotations",
}
_TABLE_SCHEMAS = {
    "otel_spans": schemas.SPANS,
    "otel_logs": schemas.LOGS,
    "otel_metrics": schemas.METRICS,
    "otel_annotations": schemas.ANNOTATIONS,
}
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a valid identifier: {name!r}")
    return f"`{name}`"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


@contextmanager
def partitioned_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, overwrites replace only the partitions they write, and a task keeps the files of its partitions
    open side by side: it need not sort its rows first, which goes through the disk where memory is short."""
    wanted = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.maxConcurrentOutputFileWriters": "64"}
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@dataclass(frozen=True)
class TraceLocation:
    """A set of trace tables: ``<catalog>.<schema>.<prefix>_<table>``."""

    schema: str
    prefix: str
    catalog: str | None = None
    path: str | None = None  # where the schema's tables are stored when it is created

    def qualified_schema(self) -> str:
        parts = ([_ident(self.catalog)] if self.catalog else []) + [_ident(self.schema)]
        return ".".join(parts)

    def table_name(self, table: str) -> str:
        return f"{self.prefix}_{table}"

    def table(self, table: str) -> str:
        return f"{self.qualified_schema()}.{_ident(self.table_name(table))}"


def ensure_location(spark: SparkSession, loc: TraceLocation) -> None:
    """Create the schema and the four tables if they do not exist."""
    location = f" LOCATION '{loc.path}'" if loc.path else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {loc.qualified_schema()}{location}")
    for table, schema in _TABLE_SCHEMAS.items():
        if not spark.catalog.tableExists(loc.table(table).replace("`", "")):
            spark.createDataFrame([], schema).write.format("parquet").partitionBy("day").saveAsTable(
                loc.table(table)
            )


def list_location(spark: SparkSession, loc: TraceLocation) -> list[str]:
    """Names of the location's trace tables that exist."""
    if not spark.catalog.databaseExists(loc.schema):
        return []
    wanted = {loc.table_name(t) for t in _TABLE_SCHEMAS}
    return sorted(t.name for t in spark.catalog.listTables(loc.schema) if t.name in wanted)


def drop_location(spark: SparkSession, loc: TraceLocation) -> None:
    """Drop the location's four trace tables."""
    for table in _TABLE_SCHEMAS:
        spark.sql(f"DROP TABLE IF EXISTS {loc.table(table)}")


def append(spark: SparkSession, df: DataFrame, loc: TraceLocation, table: str = "otel_spans") -> None:
    """Append rows to a location's table, creating schema and tables on first write."""
    ensure_location(spark, loc)
    finish_replacements(spark, loc.table(table))
    schema = _TABLE_SCHEMAS[table]
    with partitioned_writes(spark):
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(loc.table(table))


def span_append(spark: SparkSession, spans: DataFrame, loc: TraceLocation) -> DataFrame:
    """Append spans (duplicates included) and return the spans table as stored."""
    append(spark, spans, loc, "otel_spans")
    return spark.table(loc.table("otel_spans"))


def span_scan(spark: SparkSession, loc: TraceLocation) -> DataFrame:
    """The spans of a location, found through the catalog. Status is a struct (code, message), also where
    the table keeps it as the flat columns ``status_code`` and ``status_message``."""
    from tracelake.operators.reports import normalised_status_code

    spans = spark.table(loc.table("otel_spans"))
    if "status" in spans.columns:
        return spans
    status = F.struct(normalised_status_code(F.col("status_code")).alias("code"), F.col("status_message").alias("message"))
    return spans.withColumn("status", status).drop("status_code", "status_message")


def copy_into_location(spark: SparkSession, tables: dict[str, DataFrame], loc: TraceLocation) -> None:
    """Load whole tables into a location (used to stage a store before maintenance)."""
    ensure_location(spark, loc)
    for table, df in tables.items():
        append(spark, df, loc, table)


# --- deletes ----------------------------------------------------------------------------


def rewrite_partitions(spark: SparkSession, table: str, flag) -> tuple[int, int]:
    """Delete rows of a day-partitioned catalog table.

    ``flag`` maps the table's DataFrame to the same rows plus a boolean ``_gone`` column
    (it may join other tables). Only days holding rows to delete are rewritten; days left
    empty are dropped. Returns (rows_before, rows_deleted).
    """
    finish_replacements(spark, table)
    current = spark.table(table)
    cols = current.columns
    before = current.count()
    flagged = flag(current).withColumn("_gone", F.coalesce(F.col("_gone"), F.lit(False)))
    # The distinct days are partition values, a list bounded by the calendar.
    affected_days = [r["day"] for r in flagged.where("_gone").select("day").distinct().collect()]
    if not affected_days:
        return before, 0
    replace_days(spark, table, flagged.where(F.col("day").isin(affected_days) & ~F.col("_gone")).select(*cols), affected_days)
    after = spark.table(table).count()
    return before, before - after


def _staged_tables(table: str) -> str:
    return table.rstrip("`") + "_replacing_"


def _write_days(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace the days that ``rows`` has; other days stay."""
    with partitioned_writes(spark):
        rows.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def replace_days(spark: SparkSession, table: str, rows: DataFrame, days: list) -> None:
    """Replace the partitions ``days`` of a catalog table by ``rows``, which may be read from that table.

    The rows are stored beside the table first, and marked as complete. After a failure from then on,
    ``finish_replacements`` completes the step; after one before, the table is unchanged.
    """
    staged_name = f"{_staged_tables(table)}{uuid.uuid4().hex[:12]}`"
    with partitioned_writes(spark):
        rows.write.format("parquet").partitionBy("day").saveAsTable(staged_name)
    staged = spark.table(staged_name)
    kept_days = {r["day"] for r in staged.select("day").distinct().collect()}
    spark.sql(f"ALTER TABLE {staged_name} SET TBLPROPERTIES ('replacement' = 'complete')")
    if kept_days:
        _write_days(spark, staged.select(*spark.table(table).columns), table)
    for day in days:
        if day not in kept_days:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = DATE'{day.isoformat()}')")
    spark.sql(f"DROP TABLE IF EXISTS {staged_name}")
    spark.catalog.refreshTable(table)


def finish_replacements(spark: SparkSession, table: str) -> None:
    """Complete what a failed run of ``replace_days`` left half done on ``table``.

    The staged table of that run is marked as applied and kept.
    """
    schema, start = _staged_tables(table).rsplit(".", 1)
    for found in spark.sql(f"SHOW TABLES IN {schema} LIKE '{start.strip('`')}*'").collect():
        staged_name = f"{schema}.`{found['tableName']}`"
        marks = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {staged_name}").collect()}
        if marks.get("replacement") == "complete":
            _write_days(spark, spark.table(staged_name).select(*spark.table(table).columns), table)
            spark.sql(f"ALTER TABLE {staged_name} SET TBLPROPERTIES ('replacement' = 'applied')")


REPORT_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"


def delete_traces(
    spark: SparkSession,
    loc: TraceLocation,
    trace_ids: DataFrame,
    extra: dict | None = None,
) -> DataFrame:
    """Remove whole traces from the four tables of a location.

    Ids are matched exactly; NULL and '' never match, and rows with a NULL trace_id are
    kept. ``extra`` maps a table name (e.g. 'otel_annotations') to a function of the
    table's DataFrame giving a further boolean condition of rows to delete. Returns one
    row per table with rows_before, rows_deleted and rows_after.
    """
    extra = extra or {}
    # The ids usually come from the spans table, so they are stored before any table changes,
    # and spans go last. A run that failed part-way leaves its ids, and the next one takes them up.
    pending = f"{loc.qualified_schema()}.{_ident(loc.prefix + '_pending_deletes')}"
    wanted = trace_ids.select("trace_id").where(F.col("trace_id").isNotNull() & (F.col("trace_id") != ""))
    wanted.write.format("parquet").mode("append").saveAsTable(pending)
    hits = spark.table(pending).distinct().withColumn("_hit", F.lit(True))
    counts = {}
    for signal in ("logs", "metrics", "annotations", "spans"):
        table = SIGNAL_TABLES[signal]
        cond = extra.get(table)

        def flag(df, cond=cond):
            joined = df.join(hits, "trace_id", "left")
            gone = F.col("_hit").isNotNull()
            if cond is not None:
                gone = gone | F.coalesce(cond(joined), F.lit(False))
            return joined.withColumn("_gone", gone).drop("_hit")

        counts[signal] = rewrite_partitions(spark, loc.table(table), flag)
    spark.sql(f"DROP TABLE IF EXISTS {pending}")
    report = [(signal, before, deleted, before - deleted) for signal, (before, deleted) in ((s, counts[s]) for s in SIGNAL_TABLES)]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def erase_user(spark: SparkSession, loc: TraceLocation, user_id: str) -> DataFrame:
    """Erase one user: every trace with a span whose ``user.id`` is the user, from all
    four tables, and the user's own HUMAN feedback on any trace."""
    spans = spark.table(loc.table("otel_spans"))
    ids = spans.where(F.col("attributes").getItem(schemas.USER_ID) == F.lit(user_id)).select("trace_id").distinct()

    def own_feedback(df):
        return (F.col("source") == "HUMAN") & (F.col("source_id") == F.lit(user_id))

    return delete_traces(spark, loc, ids, {"otel_annotations": own_feedback})


def purge_expired(spark: SparkSession, loc: TraceLocation, as_of, retention_days: int) -> DataFrame:
    """Delete traces whose latest span time is before ``as_of`` minus the retention, and
    background logs and metrics (NULL trace_id) older than that cutoff. A trace crossing
    the cutoff is kept whole; annotations of unknown traces are kept."""
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    spans = spark.table(loc.table("otel_spans"))
    expired = (
        spans.where(F.col("trace_id") != "")
        .groupBy("trace_id")
        .agg(F.max("time").alias("_last"))
        .where(F.col("_last") < cutoff)
        .select("trace_id")
    )

    def old_background(df):
        return F.col("trace_id").isNull() & (F.col("time") < cutoff)

    return delete_traces(
        spark, loc, expired, {"otel_logs": old_background, "otel_metrics": old_background}
    )


def legacy_as_spans(legacy: DataFrame) -> DataFrame:
    """Legacy flat spans in the current shape: one row per (trace_id, span_id) (greatest
    end, then start), status as a struct, attributes parsed to a string map (an empty map
    when invalid), span_type folded into attributes, kind internal and no events."""
    from tracelake.functions.columns import nanos_to_timestamp, utc_day
    from tracelake.operators.reports import normalised_status_code, resolved_legacy

    r = resolved_legacy(legacy)
    parsed = F.from_json(F.col("attributes"), "map<string,string>")
    obj = F.coalesce(F.schema_of_variant(F.try_parse_json(F.col("attributes"))).startswith("OBJECT"), F.lit(False))
    attrs = F.when(obj, F.coalesce(parsed, F.create_map().cast("map<string,string>"))).otherwise(
        F.create_map().cast("map<string,string>")
    )
    with_type = F.when(
        F.col("span_type").isNotNull() & ~F.array_contains(F.map_keys(F.col("_a")), schemas.SPAN_TYPE),
        F.map_concat(F.col("_a"), F.create_map(F.lit(schemas.SPAN_TYPE), F.col("span_type"))),
    ).otherwise(F.col("_a"))
    t = nanos_to_timestamp("start_time_unix_nano")
    return r.withColumn("_a", attrs).select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        F.lit("SPAN_KIND_INTERNAL").alias("kind"),
        "start_time_unix_nano",
        "end_time_unix_nano",
        t.alias("time"),
        F.struct(normalised_status_code(F.col("status_code")).alias("code"), F.col("status_message").alias("message")).alias(
            "status"
        ),
        with_type.alias("attributes"),
        F.array().cast(f"array<{schemas.SPAN_EVENT.simpleString()}>").alias("events"),
        "experiment_id",
        F.current_timestamp().alias("ingest_time"),
        utc_day(t).alias("day"),
    )


MIGRATED_COLUMNS = [
    "trace_id",
    "span_id",
    "parent_span_id",
    "name",
    "start_time_unix_nano",
    "end_time_unix_nano",
    "status",
    "attributes",
    "experiment_id",
    "time",
    "day",
]


def migrate_legacy(spark: SparkSession, legacy: DataFrame, loc: TraceLocation) -> DataFrame:
    """Copy legacy spans not yet in the location's spans table; return the rows added.

    Candidates are staged in a table first, so the append and the returned rows are the
    same rows; a rerun finds every span present and adds nothing."""
    ensure_location(spark, loc)
    target = spark.table(loc.table("otel_spans")).select("trace_id", "span_id")
    new = legacy_as_spans(legacy).join(target, ["trace_id", "span_id"], "left_anti")
    staged_name = f"{loc.qualified_schema()}.`_migrating_{uuid.uuid4().hex[:12]}`"
    new.write.format("parquet").saveAsTable(staged_name)
    staged = spark.table(staged_name)
    append(spark, staged, loc, "otel_spans")
    return staged.select(*MIGRATED_COLUMNS)


def upsert_trace_metadata(spark: SparkSession, spans: DataFrame, increment: DataFrame, path: str, buckets: int = 64) -> None:
    """Merge an increment of spans into the trace-metadata table at ``path``.

    ``spans`` is the spans table including the increment. The traces the increment
    touches are summarised again from all their spans and replace their old rows; the
    table is partitioned by a hash bucket of trace_id so only buckets holding touched
    traces are rewritten. Reprocessing an increment gives the same rows.
    """
    from tracelake.operators.relational import possible_matches
    from tracelake.operators.traces import TRACE_METADATA_COLUMNS, trace_summary

    touched = cut_lineage(increment.where(F.col("trace_id") != "").select("trace_id").distinct())
    # Spans are told apart before any shuffle and summarised before the exact join, so their long attributes never travel.
    theirs = possible_matches(spans, touched, "trace_id").where("_possible").drop("_possible")
    bucket = F.pmod(F.xxhash64("trace_id"), F.lit(buckets))
    fresh = trace_summary(theirs).join(touched, "trace_id").select(*TRACE_METADATA_COLUMNS, "last_ingest_time", bucket.alias("bucket"))
    if path_exists(spark, path):
        # The buckets are partition values, at most ``buckets`` of them.
        rewritten = [r["bucket"] for r in touched.select(bucket.alias("bucket")).distinct().collect()]
        old = possible_matches(spark.read.parquet(path).where(F.col("bucket").isin(rewritten)), touched, "trace_id")
        untouched = old.where("_possible").join(touched, "trace_id", "left_anti")
        kept = old.where(~F.col("_possible")).unionByName(untouched)
        merged = kept.select(*fresh.columns).unionByName(fresh)
    else:
        merged = fresh
    staged = f"{path}_staged_{uuid.uuid4().hex[:12]}"
    with partitioned_writes(spark):
        # By bucket, or else the files of a bucket would multiply with each increment.
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").partitionBy("bucket").parquet(path)
