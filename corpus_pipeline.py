"""From raw documents to token ids: the stages of preparing a training corpus, in order.

Each stage takes a session, the documents that the stage before it kept, and the folder of
tables, and returns the documents that it keeps, with the columns of ``documents``. The last one returns
token ids. Between stages the documents are written as Parquet, so a stage
can be run again by itself.

Null texts count as empty ones where a stage judges them, and stay null. The classifier
scores them like any text; line dedup and the benchmark check find nothing in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality_classifier
from tracelake.llm.jobs import GOOD, TRAINING_ROWS, tokenizer_file
from tracelake.llm.staging import cut, few_or_shuffled, staged
from tracelake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(TRAINING_ROWS)
    model = quality_classifier.fit(quality_classifier.measured(docs), labels)
    return docs.where(quality_classifier.score_of_text(model)("text") >= GOOD)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that recur across documents; ``n_chars`` follows the text."""
    return line_dedup.without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Of rows that repeat both id and text one stays. Documents without an id or without words stay.
    """
    others = cut(ngram_join.near_duplicates(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id").distinct())
    kept = docs.join(few_or_shuffled(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = cut(kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    repeated = few_or_shuffled(repeated)
    return kept.join(repeated, "doc_id", "left_anti").union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows (doc_id, ids, n_tokens, ids_sha256, decoded_sha256): the token ids of each text as unsigned
    32-bit integers, with digests of the ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.encode(docs, ranks, back=True), "ids").withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
