"""Quality rules for texts, and a verdict on whole hosts learnt from their documents.

The counts per document are column expressions over its word and line arrays. Documents
that fail the base rules are then counted per host. The raw failure rate of a host with few
documents says little, so it is drawn towards the rate of all hosts by a beta prior whose
two parameters are estimated from the spread between hosts. A host whose
drawn rate is too high by itself, or far above that of all hosts, loses its other documents as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.staging import staged

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"
_WINDOW = 5


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), "")


#: How many words lie in a window that occurs twice or more. ``ordered`` holds hash and place of
#: the windows by hash, so equal ones are neighbours; it is null where all windows differ.
_REPEATED_WORDS = f"""
    aggregate(
        array_sort(transform(
            filter(ordered, (w, k) -> coalesce(get(ordered, k - 1).hash = w.hash, false) or coalesce(get(ordered, k + 1).hash = w.hash, false)),
            w -> w.at)),
        named_struct('n', 0, 'last', -{_WINDOW}),
        (found, at) -> named_struct('n', found.n + least({_WINDOW}, at - found.last), 'last', at),
        found -> found.n)
"""


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Rows (id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), all longs.

    A null text counts like an empty one: all counts are 0.
    """
    text = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(text_col, F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    arrays = text.select(
        "id", "host",
        F.length(F.translate("text", _SPACE, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("lines"), words_of(F.col("text")).alias("words"),
    )
    hashes = f"transform(sequence(0, size(words) - {_WINDOW}), k -> xxhash64({', '.join(f'words[k + {j}]' for j in range(_WINDOW))}))"
    hashed = arrays.select(
        "id", "host", "word_chars", "n_symbols", F.size("words").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(f"if(size(words) < {_WINDOW}, array(), {hashes})").alias("windows"),
    )
    ordered = "if(size(array_distinct(windows)) = size(windows), null, sort_array(transform(windows, (w, k) -> named_struct('hash', w, 'at', k))))"
    counted = hashed.withColumn("ordered", F.expr(ordered))
    return counted.select(
        "id", "host", *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.coalesce(F.expr(_REPEATED_WORDS), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Rows (host, n, failed, rate) from rows (host, base_failed), the rate drawn towards the
    mean of all hosts. Documents without a host are left out."""
    hosts = judged.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    documents, failed, spread, noise = hosts.agg(F.sum("n"), F.sum("failed"), F.var_pop(share), F.avg(share * (1 - share) / F.col("n"))).first()
    mean = ((failed or 0) + 1) / ((documents or 0) + 2)
    between = max((spread or 0) - (noise or 0), 1e-6)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judged_documents(docs: DataFrame, min_words: int = 10, most_repeated: int = 20, most_failed: float = 0.5, most_times: float = 3.0, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Rows (id, counts, base_failed, kept, host_rate), one per document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``most_repeated`` percent of
    them in repeated five-word windows. ``kept`` is false for those, and for all documents of a
    host whose drawn failure rate exceeds ``most_failed``, or ``most_times`` the failure rate of all
    documents that have a host. Where hosts are alike, no host is dropped. A document without a
    host is judged by itself; its host_rate is null. Repeated ids give a row each, and other
    columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = staged(text_counts(docs, id_col, text_col, host_col).withColumn("base_failed", failed), "text-counts")
    overall = judged.where("host is not null").agg(F.avg(F.col("base_failed").cast("int"))).first()[0] or 0.0
    rates = host_rates(judged).select("host", F.col("rate").alias("host_rate"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("host_rate") <= min(most_failed, most_times * overall), F.lit(True))
    return judged.join(rates, "host", "left").select(*(c for c in judged.columns if c != "host"), kept.alias("kept"), "host_rate")
