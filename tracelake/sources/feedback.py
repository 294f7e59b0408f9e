"""Appending people's feedback on traces to the annotations table of a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.session import scratch_path
from tracelake.sources import store

OUTCOME_COLUMNS = ["annotation_id", "trace_id", "name", "source_id", "value", "time", "outcome"]


def _among(ids: DataFrame, table: DataFrame, column: str, mark: str) -> DataFrame:
    """The values of ``column`` in ``ids`` that ``table`` has, with a true column ``mark``. The ids are the small side, so the table is read once and not moved."""
    return table.select(column).join(ids.select(column).distinct(), column, "left_semi").distinct().withColumn(mark, F.lit(True))


def feedback_outcomes(feedback: DataFrame, spans: DataFrame, annotations: DataFrame) -> DataFrame:
    """``feedback``, one row per ``annotation_id``, with its outcome: ``unknown_trace`` where no span has its trace_id
    (or that is empty), else ``already_stored`` where the annotations hold its id, else ``appended``."""
    rows = feedback.dropDuplicates(["annotation_id"])
    known = _among(rows, spans.where("trace_id != ''"), "trace_id", "_known")
    stored = _among(rows, annotations, "annotation_id", "_stored")
    outcome = F.when(F.col("_known").isNull(), "unknown_trace").when(F.col("_stored"), "already_stored").otherwise("appended")
    joined = rows.join(known, "trace_id", "left").join(stored, "annotation_id", "left")
    return joined.select(*rows.columns, outcome.alias("outcome"))


def append_feedback(spark: SparkSession, feedback: DataFrame, loc: store.TraceLocation) -> DataFrame:
    """Append ``feedback`` (rows of the annotations table) on known traces to a location; return what became of each row.

    Feedback on unknown traces goes to the table ``<prefix>_feedback_quarantine``. What is in either table already
    is not added again, so the same feedback may be sent twice, also after a run that failed part-way.
    Later feedback on a trace stands beside the earlier one. Every row needs an ``annotation_id``.
    """
    store.ensure_location(spark, loc)
    annotations = loc.table("otel_annotations")
    store.finish_replacements(spark, annotations)
    names = schemas.ANNOTATIONS.fieldNames()
    decided = feedback_outcomes(feedback.select(*names), spark.table(loc.table("otel_spans")), spark.table(annotations))
    # Stored first: once rows are appended, the same question would have another answer.
    path = scratch_path(spark, "feedback")
    decided.write.parquet(path)
    decided = spark.read.schema(decided.schema).parquet(path)

    quarantine = loc.table("feedback_quarantine")
    unknown = decided.where("outcome = 'unknown_trace'").select(*names)
    if spark.catalog.tableExists(quarantine.replace("`", "")):
        unknown = unknown.join(_among(unknown, spark.table(quarantine), "annotation_id", "_held"), "annotation_id", "left_anti").select(*names)
        unknown.write.insertInto(quarantine)
    else:
        unknown.write.format("parquet").saveAsTable(quarantine)
    store.append(spark, decided.where("outcome = 'appended'").select(*names), loc, "otel_annotations")
    return decided.select(*OUTCOME_COLUMNS)
