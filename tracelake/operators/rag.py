"""Retrieval-augmented answering over tables of questions.

``keyword_retrieve`` is an exact substring theta-join without a nested loop over
questions x entries. A query token holds no white space, so an entry contains it exactly if
one of the entry's words (runs without white space) does. Tokens are therefore matched with
the distinct words of the knowledge base: each word is indexed by its character grams of
length 1 to 3, each distinct token probes the index with its first (up to) three
characters, and candidates are verified with ``contains``. Words and tokens keep only their
first ``k`` entries (a per-group limit planned as ``WindowGroupLimit``), which is still
exact because a question's first ``k`` hits are among the union of its tokens' first
``k``. Model calls run in ``mapInPandas`` with one client per partition, paced to a rate
budget, and failures are recorded per row.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.operators.evaluation import parsed_hits
from tracelake.session import cut_lineage

GRAM = 3
# Questions under one word that a task compares with the others under it.
PART = 1000
DEFAULT_INSTRUCTION = (
    "Answer the user's question using only the context provided. "
    "If the context does not cover the question, say you do not know."
)


def _without_space(c: Column) -> Column:
    """The runs of a string between Unicode white space."""
    return F.filter(F.split(c, r"(?U)\s+"), lambda t: F.length(t) > 0)


def query_tokens(text: str | Column) -> Column:
    """Lowercased query split on runs of Unicode white space, empty tokens dropped."""
    c = F.col(text) if isinstance(text, str) else text
    return _without_space(F.lower(c))


def _grams(c: Column) -> Column:
    """Distinct substrings of length 1..GRAM of a string."""
    n = F.length(c)
    return F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.lit(GRAM)),
                lambda g: F.when(
                    n >= g,
                    F.transform(F.sequence(F.lit(1), n - g + 1), lambda i: F.substring(c, i, g)),
                ).otherwise(F.array().cast("array<string>")),
            )
        )
    )


def keyword_retrieve(
    queries: DataFrame, kb: DataFrame, k: int = 2, key: str = "question_id", text: str = "question"
) -> DataFrame:
    """For each query row, the first ``k`` entries (smallest ``pos``) whose lowercased
    text or stored entry_id contains some query token, ranked 1..k; one fallback row
    when nothing matches. Returns ``key``, rank, pos, entry_id, text."""
    asked = queries.select(key, F.explode_outer(F.array_distinct(query_tokens(text))).alias("token"))
    first = _first_entries(asked.where("token is not null").select("token").distinct(), kb, k)
    together = F.array_distinct(F.flatten(F.collect_list("entries")))
    # A frequent word brings all its questions to one task. They stream past its few entries there and are not sorted.
    found = (
        asked.join(first.hint("shuffle_hash"), "token", "left").groupBy(key).agg(F.slice(F.array_sort(together), 1, k).alias("_pos"))
        .select(key, F.posexplode_outer("_pos").alias("_at", "pos"))
    )
    served = kb.join(first.select(F.explode("entries").alias("pos")).distinct(), "pos", "left_semi").select("pos", "entry_id", "text")
    missing = F.col("pos").isNull()
    return found.join(served, "pos", "left").select(
        key,
        (F.coalesce("_at", F.lit(0)) + 1).cast("int").alias("rank"),
        "pos",
        F.when(missing, schemas.FALLBACK_ID).otherwise(F.col("entry_id")).alias("entry_id"),
        F.when(missing, schemas.FALLBACK_TEXT).otherwise(F.col("text")).alias("text"),
    )


def _first_entries(tokens: DataFrame, kb: DataFrame, k: int) -> DataFrame:
    """Rows (token, entries): the ``k`` smallest ``pos`` of the entries that contain each token; tokens in no entry are left out."""

    def first_k(rows: DataFrame, by: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy("pos"))
        return rows.distinct().withColumn("_r", rank).where(F.col("_r") <= k).groupBy(by).agg(F.collect_list("pos").alias("entries"))

    empty = F.array().cast("array<string>")
    held = F.concat(F.coalesce(query_tokens("text"), empty), F.coalesce(_without_space(F.col("entry_id")), empty))
    words = first_k(kb.select("pos", F.explode(F.array_distinct(held)).alias("word")), "word")
    index = words.select("word", "entries", F.explode(_grams(F.col("word"))).alias("gram"))
    matched = tokens.withColumn("gram", F.substring("token", 1, GRAM)).join(index, "gram").where(F.col("word").contains(F.col("token")))
    return first_k(matched.select("token", F.explode("entries").alias("pos")), "token")


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per question_id (rows sharing it are copies)."""
    return questions.dropDuplicates(["question_id"])


def hits_by_key(hits: DataFrame, key: str = "question_id") -> DataFrame:
    """Hits gathered into one ordered array per key (at most k per key)."""
    return hits.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "entry_id", "text"))),
            lambda h: F.struct(h["entry_id"].alias("id"), h["text"].alias("text")),
        ).alias("hits")
    )


def hit_positions(hits: DataFrame, key: str = "question_id") -> DataFrame:
    """Per key the ``pos`` of its hits in order of rank, as ``found``; a fallback has the position null."""
    at = F.array_sort(F.collect_set(F.struct("rank", "pos")))
    return hits.groupBy(key).agg(F.transform(at, lambda h: h["pos"]).alias("found"))


def with_entries(asked: DataFrame, kb: DataFrame) -> DataFrame:
    """Rows with ``hits`` as in ``hits_by_key`` in place of the positions in ``found``.

    Texts are gathered once for each list of positions, not for each question, and meet the questions last, so
    that no question is sorted or grouped together with the texts it found.
    """
    asked = cut_lineage(asked)
    lists = asked.select("found").distinct().select("found", F.posexplode("found").alias("rank", "pos"))
    missing = F.col("pos").isNull()
    entries = lists.join(kb.select("pos", "entry_id", "text"), "pos", "left").select(
        "found",
        "rank",
        F.when(missing, schemas.FALLBACK_ID).otherwise(F.col("entry_id")).alias("entry_id"),
        F.when(missing, schemas.FALLBACK_TEXT).otherwise(F.col("text")).alias("text"),
    )
    return asked.join(hits_by_key(entries, "found"), "found").drop("found")


def context_assemble(hits: Column) -> Column:
    """Each hit as '- ' + text, joined with newlines in order."""
    return F.array_join(F.transform(hits, lambda h: F.concat(F.lit("- "), h["text"])), "\n")


def prompt_build(context: Column, question: Column, instruction: str = DEFAULT_INSTRUCTION) -> Column:
    """System message (instruction, blank line, 'Context:' and the context), then the
    user's question as stored."""
    system = F.concat(F.lit(instruction + "\n\nContext:\n"), context)
    return F.array(
        F.struct(F.lit("system").alias("role"), system.alias("content")),
        F.struct(F.lit("user").alias("role"), question.alias("content")),
    )


# --- model calls -------------------------------------------------------------------------

ModelFactory = Callable[[], Any]


class ContextEchoModel:
    """A deterministic offline chat model for tests and dry runs.

    It raises when the question's length is a multiple of 13, answers 'I do not know.'
    when the only context line is the fallback, and otherwise returns the first
    ``max_tokens`` characters of the context.
    """

    def chat(self, messages, max_tokens: int = 200, temperature: float = 0.2) -> dict:
        system, user = messages[0]["content"], messages[1]["content"]
        if len(user) % 13 == 0:
            raise ValueError("question length rejected by the model")
        context = system.split("Context:\n", 1)[1] if "Context:\n" in system else ""
        if context == "- " + schemas.FALLBACK_TEXT:
            reply = "I do not know."
        else:
            reply = context[:max_tokens]
        return {"choices": [{"message": {"role": "assistant", "content": reply}}]}


GENERATE_SCHEMA = (
    "answer string, error_type string, error string, call_start_ns bigint, call_end_ns bigint"
)


def batch_generate(
    prompts: DataFrame,
    model: ModelFactory,
    keys: list[str],
    messages: str = "messages",
    max_tokens: int = 200,
    temperature: float = 0.2,
    rate_per_s: float | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Call a chat model once per row and keep the first choice's content.

    ``model`` is a picklable factory; each partition builds one client. A failed call
    records the exception's type name and message, and the batch goes on.
    With ``rate_per_s`` the budget is split evenly over ``partitions`` partitions, which
    must then be given, each pausing between calls to stay within its share.
    """
    if rate_per_s and partitions is None:
        raise ValueError("a rate needs the number of partitions that share it")
    df = prompts.select(*keys, messages)
    if partitions is not None:
        df = df.repartition(partitions, *keys)
    pause = partitions / rate_per_s if rate_per_s else 0.0
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model()
        for pdf in batches:
            out = []
            for msgs in pdf[messages]:
                start = time.time_ns()
                try:
                    conv = [{"role": m["role"], "content": m["content"]} for m in msgs]
                    resp = client.chat(conv, max_tokens=max_tokens, temperature=temperature)
                    out.append((resp["choices"][0]["message"]["content"], None, None, start, time.time_ns()))
                except Exception as exc:
                    out.append((None, type(exc).__name__, str(exc), start, time.time_ns()))
                if pause:
                    time.sleep(pause)
            res = pdf[keys].copy()
            res[["answer", "error_type", "error", "call_start_ns", "call_end_ns"]] = pd.DataFrame(
                out, index=pdf.index
            )
            yield res

    return df.mapInPandas(run, f"{key_schema}, {GENERATE_SCHEMA}")


# --- the agent over a table of questions ---------------------------------------------------


def _json_string(c: Column) -> Column:
    """A string as a JSON string literal."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def agent_spans(answers: DataFrame, agent_name: str = "answer_question", model_name: str = "chat-model") -> DataFrame:
    """Three spans per answered question: the AGENT root and its RETRIEVER and LLM
    children, with an error status on the model span and the root when the call failed."""
    a = answers
    def sid(slot):
        return F.substring(F.md5(F.concat_ws(":", "trace_id", F.lit(str(slot)))), 1, 16)

    err = F.col("error_type").isNotNull()
    status = F.struct(
        F.when(err, F.lit(schemas.STATUS_ERROR)).otherwise(F.lit(schemas.STATUS_OK)).alias("code"),
        F.when(err, F.concat_ws(": ", "error_type", "error")).alias("message"),
    )
    events = F.when(
        err,
        F.array(
            F.struct(
                F.col("call_end_ns").alias("time_unix_nano"),
                F.lit("exception").alias("name"),
                F.create_map(
                    F.lit("exception.type"), F.col("error_type"), F.lit("exception.message"), F.col("error")
                ).alias("attributes"),
            )
        ),
    ).otherwise(F.array().cast(f"array<{schemas.SPAN_EVENT.simpleString()}>"))
    no_events = F.array().cast(f"array<{schemas.SPAN_EVENT.simpleString()}>")
    ok_status = F.struct(F.lit(schemas.STATUS_OK).alias("code"), F.lit(None).cast("string").alias("message"))
    hits_json = F.to_json("hits")
    root_out = F.when(F.col("answer").isNotNull(), _json_string(F.col("answer")))
    spans = F.array(
        F.struct(
            sid(0).alias("span_id"),
            F.lit(None).cast("string").alias("parent_span_id"),
            F.lit(agent_name).alias("name"),
            F.col("call_start_ns").alias("start"),
            F.col("call_end_ns").alias("end"),
            status.alias("status"),
            F.map_filter(
                F.create_map(
                    F.lit(schemas.SPAN_TYPE), F.lit("AGENT"),
                    F.lit(schemas.SPAN_INPUTS), F.to_json(F.struct(F.col("question").alias("question"))),
                    F.lit(schemas.SPAN_OUTPUTS), root_out,
                    F.lit(schemas.USER_ID), F.col("user_id"),
                    F.lit(schemas.SESSION_ID), F.col("session_id"),
                ),
                lambda k, v: v.isNotNull(),
            ).alias("attributes"),
            no_events.alias("events"),
        ),
        F.struct(
            sid(1).alias("span_id"),
            sid(0).alias("parent_span_id"),
            F.lit("retrieve").alias("name"),
            F.col("call_start_ns").alias("start"),
            F.col("call_start_ns").alias("end"),
            ok_status.alias("status"),
            F.create_map(
                F.lit(schemas.SPAN_TYPE), F.lit("RETRIEVER"),
                F.lit(schemas.SPAN_INPUTS), F.to_json(F.struct(F.col("question").alias("query"))),
                F.lit(schemas.SPAN_OUTPUTS), hits_json,
            ).alias("attributes"),
            no_events.alias("events"),
        ),
        F.struct(
            sid(2).alias("span_id"),
            sid(0).alias("parent_span_id"),
            F.lit("call_llm").alias("name"),
            F.col("call_start_ns").alias("start"),
            F.col("call_end_ns").alias("end"),
            status.alias("status"),
            F.map_filter(
                F.create_map(
                    F.lit(schemas.SPAN_TYPE), F.lit("LLM"),
                    F.lit(schemas.MODEL), F.lit(model_name),
                    F.lit(schemas.SPAN_INPUTS), F.to_json("messages"),
                    F.lit(schemas.SPAN_OUTPUTS), root_out,
                ),
                lambda k, v: v.isNotNull(),
            ).alias("attributes"),
            events.alias("events"),
        ),
    )
    from tracelake.functions.columns import nanos_to_timestamp, utc_day

    exploded = a.select("trace_id", "experiment_id", F.inline(spans))
    return exploded.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        F.when(F.col("name") == "call_llm", "SPAN_KIND_CLIENT").otherwise("SPAN_KIND_INTERNAL").alias("kind"),
        F.col("start").alias("start_time_unix_nano"),
        F.col("end").alias("end_time_unix_nano"),
        nanos_to_timestamp("start").alias("time"),
        "status",
        "attributes",
        "events",
        "experiment_id",
        F.current_timestamp().alias("ingest_time"),
        utc_day(nanos_to_timestamp("start")).alias("day"),
    )


def answer_questions(
    spark,
    questions: DataFrame,
    kb: DataFrame,
    model: ModelFactory,
    run_id: str,
    out_path: str,
    k: int = 2,
    instruction: str = DEFAULT_INSTRUCTION,
    experiment_id: str = "batch_agent",
    rate_per_s: float | None = None,
    partitions: int | None = None,
    retrieve: Callable[..., DataFrame] = keyword_retrieve,
) -> DataFrame:
    """Run the retrieval-augmented agent over a table of questions as run ``run_id``.

    Each distinct question is retrieved against ``kb`` by ``retrieve(questions, kb, k=k)``, which returns
    question_id, rank, entry_id and text, at least one row per question. It is then prompted and sent to the model;
    answers are appended to ``<out_path>/answers`` and three spans per question to
    ``<out_path>/otel_spans`` (day-partitioned). Questions already answered in this run
    are skipped, so a rerun never calls the model again for them. Returns the run's
    answers: question_id, trace_id, hit_ids, answer, error_type.
    """
    from tracelake.sources.store import path_exists

    answers_path = f"{out_path}/answers"
    q = distinct_questions(questions)
    if path_exists(spark, answers_path):
        done = spark.read.parquet(answers_path).where(F.col("run_id") == run_id).select("question_id")
        q = q.join(done, "question_id", "left_anti")
    hits = retrieve(q, kb, k=k)
    if retrieve is keyword_retrieve:
        asked = with_entries(q.join(hit_positions(hits), "question_id"), kb)
    else:  # its texts need not be those of the entries
        asked = q.join(hits_by_key(hits), "question_id")
    prompts = cut_lineage(asked.select(
        "question_id",
        "question",
        "user_id",
        "session_id",
        "hits",
        F.md5(F.concat_ws(":", F.lit(run_id), F.col("question_id").cast("string"))).alias("trace_id"),
        prompt_build(context_assemble(F.col("hits")), F.col("question"), instruction).alias("messages"),
    ))  # retrieval runs once, although the answers are joined back to it
    generated = batch_generate(
        prompts, model, ["question_id"], rate_per_s=rate_per_s, partitions=partitions
    )
    new_answers = prompts.join(generated, "question_id").select(
        F.lit(run_id).alias("run_id"),
        F.lit(experiment_id).alias("experiment_id"),
        "question_id",
        "trace_id",
        "question",
        "user_id",
        "session_id",
        "hits",
        "messages",
        F.transform("hits", lambda h: h["id"]).alias("hit_ids"),
        "answer",
        "error_type",
        "error",
        "call_start_ns",
        "call_end_ns",
    )
    # Written first, so the model is called exactly once per question per action.
    new_answers.write.mode("append").parquet(answers_path)
    stored = spark.read.parquet(answers_path).where(F.col("run_id") == run_id)
    if path_exists(spark, f"{out_path}/otel_spans"):
        written = spark.read.parquet(f"{out_path}/otel_spans").select("trace_id").distinct()
        to_write = stored.join(written, "trace_id", "left_anti")
    else:
        to_write = stored
    agent_spans(to_write).write.mode("append").partitionBy("day").parquet(f"{out_path}/otel_spans")
    return stored.select("question_id", "trace_id", "hit_ids", "answer", "error_type")


# --- retrieval reports ---------------------------------------------------------------------


def _retriever_spans(spans: DataFrame) -> DataFrame:
    from tracelake.functions.columns import attr
    from tracelake.operators.relational import latest_spans

    s = latest_spans(spans, ["attributes"]).where(attr(schemas.SPAN_TYPE) == "RETRIEVER")
    return s.select(
        "trace_id",
        "span_id",
        attr(schemas.SPAN_INPUTS).alias("inputs"),
        parsed_hits(attr(schemas.SPAN_OUTPUTS)).alias("hits"),
    )


def kb_entry_usage(spans: DataFrame, kb: DataFrame) -> DataFrame:
    """How often each knowledge entry was served, in how many traces, and whether it
    still exists in the knowledge base."""
    hits = _retriever_spans(spans).select("trace_id", F.explode("hits").alias("h")).select(
        "trace_id", F.col("h.id").alias("entry_id")
    ).where(F.col("entry_id").isNotNull())
    usage = hits.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("trace_id").alias("traces")
    )
    known = kb.select("entry_id").distinct().withColumn("_in", F.lit(True))
    return usage.join(known, "entry_id", "left").select(
        "entry_id", "hits", "traces", F.coalesce("_in", F.lit(False)).alias("in_kb")
    )


def fallback_rate_by_agent(spans: DataFrame) -> DataFrame:
    """Per agent (the trace's root name): retrievals, fallbacks and empty retrievals."""
    from tracelake.operators.traces import traces_with_root

    r = _retriever_spans(spans)
    agents = traces_with_root(spans).select("trace_id", F.col("root_name").alias("agent"))
    j = r.join(agents, "trace_id", "left")
    fallback = (F.size("hits") == 1) & (F.col("hits")[0]["id"] == F.lit(schemas.FALLBACK_ID))
    empty = F.col("hits").isNull() | (F.size("hits") == 0)
    g = j.groupBy("agent").agg(
        F.count(F.lit(1)).alias("retrievals"),
        F.count_if(F.coalesce(fallback, F.lit(False))).alias("fallbacks"),
        F.count_if(empty).alias("empty"),
    )
    return g.withColumn("fallback_rate", F.col("fallbacks") / F.col("retrievals"))


def retrieval_regression_diff(spans: DataFrame, kb: DataFrame, k: int = 2) -> DataFrame:
    """Replays each recorded retrieval against the knowledge base as it is now and
    compares the hit ids with those the agent saw."""
    r = _retriever_spans(spans)
    v = F.try_parse_json(F.col("inputs"))
    q = F.try_variant_get(v, "$.query", "variant")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    is_str = F.coalesce(F.schema_of_variant(q) == "STRING", F.lit(False))
    recorded = r.where(is_obj & is_str).select(
        "trace_id",
        "span_id",
        F.try_variant_get(v, "$.query", "string").alias("query"),
        F.transform("hits", lambda h: h["id"]).alias("recorded_ids"),
        F.concat_ws("\u0001", "trace_id", "span_id").alias("_key"),
    )
    replay = keyword_retrieve(recorded, kb, k=k, key="_key", text="query")
    replay_ids = replay.groupBy("_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "entry_id"))), lambda x: x["entry_id"]).alias(
            "replay_ids"
        )
    )
    out = recorded.join(replay_ids, "_key", "left")
    same = F.coalesce(F.col("recorded_ids") == F.col("replay_ids"), F.lit(False))
    return out.select("trace_id", "span_id", "query", "recorded_ids", "replay_ids", same.alias("same"))


def question_frequency_topk(questions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most asked questions after normalising case and white space."""
    from tracelake.functions.text import normalise_question

    q = distinct_questions(questions).select(
        "question_id", "user_id", normalise_question("question").alias("question_norm")
    ).where(F.col("question_norm").isNotNull() & (F.col("question_norm") != ""))
    g = q.groupBy("question_norm").agg(
        F.count(F.lit(1)).alias("asks"), F.count_distinct("user_id").alias("users")
    )
    order = [F.desc("asks"), F.asc("question_norm")]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "question_norm", "asks", "users"
    )


def near_duplicate_questions(questions: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs of distinct normalised questions whose word sets have Jaccard similarity of
    at least ``threshold``.

    Exact all-pairs similarity join by prefix filtering: words are ordered by global
    frequency (rarest first) and each set is indexed under its first
    |s| - ceil(t |s|) + 1 words; any pair reaching the threshold shares one of them, so
    candidates are complete. A pair is judged where it meets under its rarest common word and nowhere else, so
    candidates are never stored. Most are told apart by a 64-bit mask of their words; the others by their exact
    similarity. Frequent words are dealt out in parts.
    """
    from tracelake.functions.text import WORD_PATTERN, normalise_question

    items = (
        distinct_questions(questions)
        .select(normalise_question("question").alias("q"))
        .where(F.col("q").isNotNull())
        .distinct()
        .select("q", F.array_distinct(F.regexp_extract_all("q", F.lit(WORD_PATTERN), 0)).alias("w"))
        .where(F.size("w") >= min_words)
    )
    exploded = items.select("q", F.explode("w").alias("word"))
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64("word"), F.lit(64)).cast("int"))
    sets = cut_lineage(
        exploded.join(freq, "word").groupBy("q").agg(F.sort_array(F.collect_list(F.struct("f", "word"))).alias("w"), F.bit_or(bit).alias("mask"))
    )
    n = F.size("w")
    prefix = F.slice("w", F.lit(1), (n - F.ceil(F.lit(threshold) * n - 1e-9) + 1).cast("int"))
    under = sets.select("q", F.transform("w", lambda x: x["word"]).alias("w"), "mask", F.explode(prefix).alias("at"))
    under = under.select("q", "w", "mask", F.col("at.word").alias("word"), F.floor(F.col("at.f") / PART).alias("parts"))
    tasks = int(questions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("q"), F.col("parts") + 1)
    a = under.select("word", part.alias("part"), F.col("q").alias("question_a"), F.col("w").alias("wa"), F.col("mask").alias("ma"))
    b = under.select(
        "word", F.explode(F.sequence(F.lit(0).cast("bigint"), "parts")).alias("part"), F.col("q").alias("question_b"), F.col("w").alias("wb"), F.col("mask").alias("mb")
    )
    both = F.size("wa") + F.size("wb")
    near = (
        (F.col("question_a") < F.col("question_b"))
        & (F.least(F.size("wa"), F.size("wb")) >= F.lit(threshold) * F.greatest(F.size("wa"), F.size("wb")) - 1e-9)
        # each bit that differs stands for at least one word that only one of the two has
        & (F.bit_count(F.col("ma").bitwiseXOR(F.col("mb"))) <= both * ((1 - threshold) / (1 + threshold)) + 1e-9)
    )
    # small tables, but much work: the number of tasks does not follow the size
    met = a.repartition(tasks, "word", "part").join(b.repartition(tasks, "word", "part"), ["word", "part"])
    # words are compared in the same expression, as Spark may otherwise do that before the cheap tests
    common = met.select("question_a", "question_b", "word", both.alias("both"), F.when(near, F.array_intersect("wa", "wb")).alias("common"))
    shared = F.size("common")
    return common.where(F.col("common")[0] == F.col("word")).select(
        "question_a", "question_b", (shared / (F.col("both") - shared)).alias("jaccard")
    ).where(F.col("jaccard") >= threshold)
