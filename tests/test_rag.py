"""Keyword retrieval against a brute-force model of the rule, and prompt assembly."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tracelake.operators import rag
from tracelake.plans import jobs

KB = [(0, "fruit", "Apples and pears"), (1, "Tools", "Hammer and saw"), (2, "sky", "Clouds and rain")]


def brute(question, kb, k=2):
    tokens = [t for t in question.lower().split() if t]
    hits = [e for e in kb if any(t in e[2].lower() or t in e[1] for t in tokens)]
    hits.sort(key=lambda e: e[0])
    return [e[1] for e in hits[:k]] or ["fallback"]


def _retrieve(spark, questions, kb, k=2):
    q = spark.createDataFrame(list(enumerate(questions)), "question_id long, question string")
    kbdf = spark.createDataFrame(kb, "pos long, entry_id string, text string")
    hits = rag.hits_by_key(rag.keyword_retrieve(q, kbdf, k=k))
    got = {r["question_id"]: [h["id"] for h in r["hits"]] for r in hits.collect()}
    return [got[i] for i in range(len(questions))]


def test_reference_examples(spark):
    questions = ["and", "rain clouds apples", "HAM", "sky", "tools", "rain?", "", "   "]
    expected = [["fruit", "Tools"], ["fruit", "sky"], ["Tools"], ["sky"], ["fallback"], ["fallback"],
                ["fallback"], ["fallback"]]
    assert _retrieve(spark, questions, KB) == expected


def test_matches_brute_force_on_random_rows(spark):
    rnd = random.Random(3)
    alphabet = "abcdeAB é日"
    kb = [(i * 3, "id" + "".join(rnd.choice(alphabet) for _ in range(3)),
           "".join(rnd.choice(alphabet + "  ") for _ in range(rnd.randint(0, 30)))) for i in range(25)]
    questions = [" ".join("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 5)))
                          for _ in range(rnd.randint(0, 4))) for _ in range(60)]
    assert _retrieve(spark, questions, kb, k=3) == [brute(q, kb, k=3) for q in questions]


def test_texts_are_gathered_once_for_questions_with_the_same_hits(spark, tmp_path, monkeypatch):
    asked = ["and", "hammer", "nothing", None]
    rows = [(i, asked[i % 4]) for i in range(80)]
    spark.createDataFrame(rows, "question_id long, question string").write.parquet(f"{tmp_path}/questions.parquet")
    spark.createDataFrame(KB, "pos long, entry_id string, text string").write.parquet(f"{tmp_path}/knowledge_base.parquet")
    gathered, plain = [], rag.hits_by_key

    def counted(hits, *args):
        gathered.append(hits.count())
        return plain(hits, *args)

    monkeypatch.setattr(rag, "hits_by_key", counted)
    none = "- (no relevant context found)"
    want = ["- Apples and pears\n- Hammer and saw", "- Hammer and saw", none, none]
    assert dict(jobs.context_assemble(spark, str(tmp_path)).collect()) == {i: want[i % 4] for i in range(80)}
    prompts = {r["question_id"]: r["messages"] for r in jobs.prompt_build(spark, str(tmp_path)).collect()}
    assert len(prompts) == 80
    for i, (system, user) in prompts.items():
        assert system["content"].endswith("Context:\n" + want[i % 4]) and user["content"] == asked[i % 4]
    assert gathered == [4, 4]  # two hits, one hit and the fallback


def test_context_and_prompt(spark):
    df = spark.createDataFrame(
        [([("a", "first"), ("b", "")], "Why?  ")],
        "hits array<struct<id:string,text:string>>, question string",
    )
    row = df.select(
        rag.context_assemble(F.col("hits")).alias("c"),
        rag.prompt_build(rag.context_assemble(F.col("hits")), F.col("question")).alias("m"),
    ).first()
    assert row["c"] == "- first\n- "
    assert row["m"][0]["role"] == "system"
    assert row["m"][0]["content"].endswith("\n\nContext:\n- first\n- ")
    assert row["m"][1]["content"] == "Why?  "


def test_batch_generate_records_failures(spark):
    msgs = [[("system", "x\n\nContext:\n- (no relevant context found)"), ("user", "q" * 13)],
            [("system", "x\n\nContext:\n- (no relevant context found)"), ("user", "hello")],
            [("system", "x\n\nContext:\n- abc"), ("user", "hello")]]
    df = spark.createDataFrame(list(enumerate(msgs)), "id long, messages array<struct<role:string,content:string>>")
    out = {r["id"]: r for r in rag.batch_generate(df, rag.ContextEchoModel, ["id"]).collect()}
    assert out[0]["answer"] is None and out[0]["error_type"] == "ValueError"
    assert out[1]["answer"] == "I do not know."
    assert out[2]["answer"] == "- abc"


def test_a_single_json_object_is_no_list_of_hits(spark):
    from spanrows import span, spans_df

    from tracelake import schemas
    from tracelake.operators.rag import kb_entry_usage

    def retrieved(sid, outputs):
        return span("t", sid, None, "retrieve", 0, 1, attrs={schemas.SPAN_TYPE: "RETRIEVER", schemas.SPAN_OUTPUTS: outputs})

    rows = [retrieved("a", '{"id": "x", "text": "one"}'), retrieved("b", '[{"id": "y", "text": "two"}]')]
    kb = spark.createDataFrame([("y", "two")], "entry_id string, content string")
    found = kb_entry_usage(spans_df(spark, rows), kb).where("hits > 0").select("entry_id", "hits").collect()
    assert [tuple(r) for r in found] == [("y", 1)]


def test_questions_are_not_sorted_by_their_words(spark):
    asked = spark.createDataFrame([(1, "made up words"), (2, "other words")], "question_id long, question string")
    kb = spark.createDataFrame([(1, "a", "words of an entry")], "pos long, entry_id string, text string")
    plan = rag.keyword_retrieve(asked, kb)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[token#\d+\], \[token#\d+\], LeftOuter, BuildRight", plan)
