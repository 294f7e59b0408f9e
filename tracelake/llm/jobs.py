"""Corpus jobs over a folder of tables: each takes a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import byte_bpe, decontamination, licences, line_dedup, ngram_join, packed_tokens, phrase_mining, quality_classifier, quality_rules, sharding, toxicity
from tracelake.llm.staging import scratch_path, staged
from tracelake.sources.tables import read_table

#: The score from which a text counts as good.
GOOD = 0.3
#: The score from which a text counts as toxic.
TOXIC = 0.3
#: Labels to learn from; the others are kept for measuring.
TRAINING_ROWS = "crc32(cast(doc_id as string)) % 5 != 0"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as packed blocks and sum up what was written:
    per document its place among all ids, their number and their checksum."""
    path = scratch_path(spark, "tokens")
    packed_tokens.write_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return packed_tokens.token_sums(spark, path).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document the group of texts that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, root, "documents"), words=3, percent=90)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across the corpus."""
    return line_dedup.without_recurring_lines(read_table(spark, root, "documents"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number and digest of its token ids, and the digest of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.encode(read_table(spark, root, "documents"), ranks, back=True)).withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learnt from the labels of four fifths of the documents."""
    stats = quality_classifier.measured(read_table(spark, root, "documents"))
    labels = read_table(spark, root, "labels").where(TRAINING_ROWS)
    score = quality_classifier.score_of_statistics(quality_classifier.fit(stats, labels))
    scored = stats.select(F.col("id").alias("doc_id"), score("stats").alias("score"))
    return scored.selectExpr("doc_id", f"not ({TRAINING_ROWS}) as held_out", "score", f"cast(score >= {GOOD} as int) as predicted")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items found in each document, with place and similarity."""
    return decontamination.leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_judged_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document its counts, whether it fails the base rules, and whether it is kept."""
    return quality_rules.judged_documents(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """A shard and a slot per document, equal texts together where the shard has room.
    Rows are told apart by a number of their own, so repeated documents keep one row each."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        F.monotonically_increasing_id().alias("id"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("hub")
    )
    docs = staged(docs, "texts")
    placed = sharding.assign_shards(docs, docs.select("id", "hub"), shards)
    return docs.join(placed, "id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in all documents, with their family."""
    return licences.notices(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document, learnt from the labels of three quarters of the documents."""
    learnt = "crc32(cast(doc_id as string)) % 4 != 2"
    docs = read_table(spark, root, "documents")
    score = toxicity.score_of_text(toxicity.fit(docs, read_table(spark, root, "labels").where(learnt)))
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.selectExpr("doc_id", f"not ({learnt}) as held_out", "score", f"cast(score >= {TOXIC} as int) as predicted")


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_mining.collocations(read_table(spark, root, "documents"))
