"""Line dedup, decontamination, quality rules and classifier, URL rules, shards and licences."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.conftest import DOCS, ODD
from tracelake.llm import decontamination, licences, line_dedup, quality_classifier, quality_rules, sharding
from tracelake.llm.url_filter import judged_pages


def test_boilerplate_goes_and_shared_copies_stay(documents, sentence):
    """The first document with a footer or passage keeps it, the others lose it."""
    footer, passage = "posted on {} by the site team", sentence(60)
    texts = [f"{sentence(20)}\n{footer.format(k)}\n{sentence(20)}" for k in range(6)]
    texts += [f"{sentence(15)}\n{passage}" for _ in range(5)]
    copied = "\n".join(sentence(12) for _ in range(5))
    texts += [copied] * 6 + ODD
    found = {r.doc_id: r for r in line_dedup.without_recurring_lines(documents(texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        first = k in (0, 6)
        lines = None if text is None else [x for x in text.split("\n") if first or "site team" not in x and x != passage]
        assert found[k].text == (None if lines is None else "\n".join(lines))
        assert found[k].n_dropped_lines == (1 if k < 11 and not first else 0)


def test_many_copies_of_one_document_do_not_protect_a_footer(documents, sentence):
    footer, copied = sentence(8), "\n".join(sentence(12) for _ in range(5))
    texts = [f"{sentence(20)}\n{sentence(20)}\n{footer}" for _ in range(4)] + [f"{copied}\n{footer}"] * 30
    found = {r.doc_id: r.text for r in line_dedup.without_recurring_lines(documents(texts)).collect()}
    assert found == {k: text.removesuffix(f"\n{footer}") if k else text for k, text in enumerate(texts)}


def test_lines_shared_by_few_short_documents_all_go(documents, sentence):
    """Short documents that share a line are still told apart."""
    footers = [sentence(8) for _ in range(12)]
    texts = [f"{sentence(12)}\n{footer}" for footer in footers for _ in range(3)]
    found = {r.doc_id: r.text for r in line_dedup.without_recurring_lines(documents(texts)).collect()}
    assert found == {k: text.split("\n")[0] if k % 3 else text for k, text in enumerate(texts)}


def test_a_passage_inside_the_lines_of_two_documents_goes_from_one(documents, sentence):
    passage = f"{sentence(30)}. {sentence(25)}!"
    own = [f"{sentence(20)}." for _ in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}\n\n{own[2]}", f"{own[3]}  {own[4]} {passage}\n{own[5]}"]
    found = line_dedup.without_recurring_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], f"{own[3]}  {own[4]}\n{own[5]}"]
    assert [r.n_dropped_lines for r in found] == [0, 1]


def test_paragraphs_with_common_sentences_keep_their_own(documents, sentence):
    common = [f"{sentence(9)}." for _ in range(14)]
    own = [[f"{sentence(9)}." for _ in range(6)] for _ in range(2)]
    texts = [" ".join(common + own[0]), " ".join(common + own[1])]
    found = line_dedup.without_recurring_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text.strip() for r in found] == [texts[0], " ".join(own[1])]


def plain_recurring(texts, min_words=5):
    """The sentences that go, by comparing every sentence with all those of earlier documents."""

    def parsed(text):
        for n, line in enumerate((text or "").split("\n")):
            for k, one in enumerate(re.split(r"(?<=[.!?])(?= )", line)):
                words = [re.sub(r".*(?:[0-9@]|://).*", "<*>", w) for w in one.lower().split()]
                if len(words) >= min_words:
                    yield n, k, words

    def alike(a, b):
        """Equal, or different only inside one field of three words behind the leading ones."""
        if len(a) != len(b):
            return False
        places = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return not places or len(a) >= 12 and places[0] >= 3 and (places[0] - 3) // 3 == (places[-1] - 3) // 3

    all_parsed = [list(parsed(t)) for t in texts]
    return {
        (doc, n, k) for doc, rows in enumerate(all_parsed) for n, k, words in rows
        if any(alike(words, other) for before in all_parsed[:doc] for _, _, other in before)
    }


def test_dropped_sentences_equal_a_plain_comparison(documents, sentence):
    rng = random.Random(4)
    pool = [sentence(n).split() for n in (4, 5, 8, 12, 13, 20, 31) for _ in range(3)]

    def varied():
        words = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(["Changed", "x9", "a@b", "17"])
        return " ".join(words) + rng.choice([".", "!", "", "?"])

    texts = [sentence(60) + "\n" + "".join(varied() + rng.choice([" ", "  ", "\n", "\n\n"]) for _ in range(rng.randint(1, 4))) for _ in range(40)]
    found = line_dedup.recurring_sentences(documents(texts)).collect()
    assert {(r.id, place >> 32, place & 0xFFFFFFFF) for r in found for place in r.drop} == plain_recurring(texts)


def test_columns_named_like_internal_ones_survive(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 5, "p", "q", "r")], "doc_id long, text string, n_dropped_lines int, `drop` string, row string, id string")
    assert line_dedup.without_recurring_lines(docs).collect()[0].asDict() == {"doc_id": 1, "text": "a b c d e", "drop": "p", "row": "q", "id": "r", "n_dropped_lines": 0}
    assert line_dedup.without_recurring_lines(docs.limit(0)).count() == 0


def test_leaks_are_found_and_others_left(spark, documents, sentence):
    items = [sentence(n) for n in (12, 30, 60)] + ["four words are few", None, ""]
    words = items[2].split()
    near = " ".join([*words[:1], "changed", *words[2:]])
    texts = [f"{sentence(30)} {items[0].upper()}! {sentence(9)}", items[1].replace(" ", ",\n"), f"{sentence(5)} {near}", " ".join(words[:25]), sentence(300), "four words are few", *ODD]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(documents(texts), bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2)}
    assert found[0, 0].start_word == 30 and found[0, 0].similarity == 1 and 0.8 <= found[2, 2].similarity < 1
    assert decontamination.without_leaks(documents(texts), bench).count() == len(texts) - 3


def test_quality_counts_equal_a_plain_count(documents, sentence):
    again = sentence(6)
    texts = [*ODD, f"{again} {sentence(8)} {again}\n# a|b\n# a|b", "x y " * 40, sentence(50)]
    for row in quality_rules.judged_documents(documents(texts)).collect():
        text = texts[row.id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_bad_host_takes_its_documents_along(documents, sentence):
    good = [sentence(30) for _ in range(60)]
    texts = good + ["bad"] * 39 + [sentence(30)]
    sources = [f"s{k % 6}" for k in range(60)] + ["worst"] * 40
    kept = {r.id: r.kept for r in quality_rules.judged_documents(documents(texts, sources)).collect()}
    assert all(kept[k] for k in range(60)) and not any(kept[k] for k in range(60, 100))


def test_classifier_tells_shouting_from_prose(spark, documents, sentence):
    texts = [sentence(40) if k % 2 else sentence(40).upper().replace(" ", "!! ") for k in range(200)] + ODD
    docs = documents(texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)] + [(7777, 1), (5, None)], "doc_id long, quality int")
    model = quality_classifier.fit(quality_classifier.measured(docs), labels, trees=5)
    scores = dict(docs.select("doc_id", quality_classifier.score_of_text(model)("text")).collect())
    assert all((scores[k] >= 0.5) == (k % 2 == 1) for k in range(100, 200))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)


def test_classifier_without_labels_gives_one_score(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.fit(quality_classifier.measured(documents(ODD)), none)
    assert {r[0] for r in documents(ODD).select(quality_classifier.score_of_text(model)("text")).collect()} == {0.5}


def test_urls(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    canonical = '<head><link href="https://x.example.net/de/1" rel="canonical"></head>'
    pages = [
        (1, "https://A.Example.NET/en/1?q#f", None, ("a.example.net", "/en/1", "example.net/en/", "allow")),
        (2, "http://example.net", "", ("example.net", "", None, "allow")),
        (3, "http://b.org/en/2", canonical, ("b.org", "/en/2", None, "block")),
        (4, "https://b.org/en/2#part", "", ("b.org", "/en/2", None, "block")),
        (5, "http://c.org/en/3", "", ("c.org", "/en/3", None, "allow")),
        (6, "http://notexample.com/de/", "", ("notexample.com", "/de/", None, "allow")),
        (7, None, None, ("", "", None, "allow")),
        (8, "no scheme", canonical, ("", "", None, "allow")),
        (9, "http://d.org/x/y", '<meta http-equiv="refresh" content="0; url=/fr/z">', ("d.org", "/x/y", None, "allow")),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    moved = spark.createDataFrame([("http://d.org/fr/z", "http://bad.net/"), (None, "http://c.org/en/3")], "from_url string, to_url string")
    found = {r.page_id: tuple(r)[1:] for r in judged_pages(table, rules, moved).collect()}
    assert found == {p[0]: p[3] for p in pages}


@pytest.mark.parametrize("n", [0, 5, 16, 333])
def test_shards_are_even_and_keep_groups(spark, n):
    hub = lambda k: "big" if k % 3 == 0 else f"h{k // 7}"  # a third of all documents has one hub
    docs = spark.createDataFrame([(k, hub(k)) for k in range(n)], "id long, hub string")
    rows = sharding.assign_shards(docs, docs, shards=8).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(r.id for r in rows) == list(range(n))
    assert not n or max(sizes.values()) - min(sizes.get(k, 0) for k in range(8)) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    if n == 333:
        where = Counter((hub(r.id), r.shard) for r in rows)
        together = sum(max(c for (h, _), c in where.items() if h == name) for name in {hub(k) for k in range(n)} - {"big"})
        assert together >= 0.8 * sum(hub(k) != "big" for k in range(n))


def test_licences(documents, sentence):
    texts = [
        f"{sentence(20)}\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
        "He lost his driving licence on the way to the harbour and never asked for another one.", *[sentence(40) for _ in range(40)], *ODD,
    ]
    found = {(r.doc_id, r.paragraph): r.family for r in licences.notices(documents(texts)).collect()}
    assert found == {(0, 1): "MIT", (1, 0): "GPL", (2, 0): "unknown"}


def test_wrapped_licences(documents, sentence):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above"
    texts = [f"{sentence(9)}\n\n{gpl}", isc, "Released under the MIT License.\nReleased under the BSD License.", *[sentence(40) for _ in range(40)]]
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.notices(documents(texts)).collect())
    assert found == [(0, 2, "GPL"), (1, 0, "ISC"), (2, 0, "MIT"), (2, 1, "BSD")]


def test_licence_tags_and_talk_of_licences(documents, sentence):
    """Tags name their family, also in comments; ordinary talk of licences stays unknown."""
    talk = [f"The {sentence(2)} council renewed the licence of the {sentence(3)} after {sentence(4)}" for _ in range(60)]
    tags = {"// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL"}
    texts = [*(f"{tag}\n{sentence(9)}" for tag in tags), *talk, *(sentence(40) for _ in range(60))]
    found = {r.doc_id: (r.paragraph, r.family) for r in licences.notices(documents(texts)).collect()}
    assert found == {k: (0, family) for k, family in enumerate([*tags.values(), *["unknown"] * len(talk)])}


def test_a_very_long_text_of_telling_lines(documents, sentence):
    """Each line of 100,000 is judged; the wrapped and the one-line notices among them are found."""
    lines = [f"copyright {k} by the authors" for k in range(100_000)]
    lines[500] = "Released under the MIT License."
    lines[700:702] = ["Permission to use, copy, modify, and/or distribute this software for any", "purpose with or without fee is hereby granted, provided that the above"]
    found = licences.notices(documents(["\n".join(lines), *(sentence(40) for _ in range(40))]))
    assert {r.paragraph: r.family for r in found.where("family != 'unknown'").collect()} == {500: "MIT", 700: "ISC"}
    assert found.count() == len(lines) - 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (line_dedup.without_recurring_lines(empty), decontamination.leaks(empty, items), quality_rules.judged_documents(empty), licences.notices(empty), judged_pages(pages, [])):
        assert result.count() == 0
