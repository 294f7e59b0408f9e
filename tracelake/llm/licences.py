"""Licence notices in texts, by a trained paragraph classifier.

A paragraph is a line of a text, or up to four neighbouring lines over which a notice is wrapped. Its word pairs and words, as far as they occur in any
known notice, are sparse features of a multinomial logistic regression with one class for each
licence family and one for everything else. The regression learns from cut and extended
variants of the notices below, and for the class of everything else from paragraphs of the
corpus itself. The probability from which a family is believed is set so that
held-out paragraphs without a notice stay below it. A prediction counts only when the paragraph also holds
most of the words of one of the family's notices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.llm.staging import staged

#: Usual short notices and opening sentences of public licences, by family.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work, CC0 license."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Names of licences in SPDX-License-Identifier tags, by family.
TAGS = {
    "Apache-2.0": ["Apache-2.0"], "MIT": ["MIT"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"], "MPL-2.0": ["MPL-2.0"], "ISC": ["ISC"],
    "CC-BY": ["CC-BY-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0"], "CC0": ["CC0-1.0"], "Unlicense": ["Unlicense"],
}
#: Every notice has one of these, so a paragraph without them can't be confirmed and isn't classified.
TELLING = r"(?i)licen[cs]|redistribut|permission|copyright|public domain"
UNKNOWN = "unknown"
#: Lines over which a notice may be wrapped.
_WRAPPED = 4


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, digits and inner full stops and hyphens, such as by-nc or 2.0."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[.-]+(?![\p{L}\p{N}])", " "), r"[^\p{L}\p{N}.-]+"), "")


def _terms(words: str) -> str:
    """SQL for the words and pairs of neighbouring words of an array."""
    return f"array_distinct(concat({words}, if(size({words}) < 2, array(), transform(sequence(0, size({words}) - 2), k -> {words}[k] || ' ' || {words}[k + 1]))))"


def _known(spark: SparkSession) -> DataFrame:
    """Rows (family, words) of the notices."""
    tags = [(family, f"SPDX-License-Identifier: {name}") for family, names in TAGS.items() for name in names]
    return spark.createDataFrame(NOTICES + tags, "family string, notice string").select("family", words_of(F.col("notice")).alias("words"))


class NoticeClassifier:
    """The fitted regression, its families in order of class, and the probability to believe."""

    def __init__(self, spark: SparkSession, ordinary: DataFrame, doubt: float = 0.01):
        """``ordinary``: rows (words) of paragraphs without a notice, a bounded number.

        At most the share ``doubt`` of those held out may reach the probability to believe.
        """
        known = _known(spark)
        self.families = [UNKNOWN, *sorted({family for family, _ in NOTICES})]
        terms = sorted(row[0] for row in known.select(F.explode(F.expr(_terms("words")))).distinct().collect())
        self.vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features")
        cuts = "explode(if(size(words) < 5, array(words), flatten(transform(sequence(0, 2), a -> transform(sequence(0, 2), b -> slice(words, a + 1, greatest(3, size(words) - a - b)))))))"
        label = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1
        positive = known.selectExpr("family", f"{cuts} as words").select(label.cast("double").alias("label"), "words")
        ordinary = ordinary.select(F.lit(0.0).alias("label"), "words", (F.pmod(F.xxhash64("words"), F.lit(4)) == 0).alias("aside"))
        train = positive.union(ordinary.where("not aside").select("label", "words"))
        self.model: LogisticRegressionModel = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, standardization=False).fit(self._features(train))
        top = self.scored(ordinary.where("aside")).agg(F.percentile("probability", F.lit(1 - doubt))).first()[0]
        self.believed = max(0.5, top or 0.0)

    def _features(self, rows: DataFrame) -> DataFrame:
        return self.vectorizer.transform(rows.withColumn("terms", F.expr(_terms("words"))))

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` (words) with the likeliest family and its probability."""
        found = self.model.transform(self._features(rows)).withColumn("each", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "terms", "prediction")
        family = F.slice(F.col("each"), 2, len(self.families))
        return found.select(*rows.columns, F.array_max(family).alias("probability"), F.element_at(F.array(*map(F.lit, self.families[1:])), F.array_position(family, F.array_max(family)).cast("int")).alias("family"))


def _paragraphs(texts: DataFrame) -> DataFrame:
    """Rows (row, id, paragraph, n, words): each run of ``n`` lines, up to four, that has a telling word.

    Each line takes only the next three with it, so a long text costs no more than its length.
    """
    lines = texts.where(F.col("text").rlike(TELLING)).select(F.monotonically_increasing_id().alias("row"), "id", F.split("text", "\n").alias("lines"))
    shifted = F.arrays_zip(*(F.expr(f"slice(lines, {k + 1}, size(lines))").alias(f"l{k}") for k in range(_WRAPPED)))
    starts = lines.select("row", "id", F.posexplode(shifted).alias("paragraph", "next"))
    runs = [F.array("next.l0")]
    for k in range(1, _WRAPPED):
        run = [F.col(f"next.l{j}") for j in range(k + 1)]
        runs.append(F.when(reduce(Column.__and__, (F.coalesce(F.trim(x) != "", F.lit(False)) for x in run)), F.array(*run)))
    parts = starts.select("row", "id", "paragraph", F.posexplode(F.array(*runs)).alias("k", "part")).where("part is not null")
    told = parts.select("row", "id", "paragraph", (F.col("k") + 1).alias("n"), F.array_join("part", " ").alias("line")).where(F.col("line").rlike(TELLING))
    return told.withColumn("words", words_of(F.col("line"))).drop("line")


def _apart(judged: DataFrame) -> DataFrame:
    """Of overlapping paragraphs the one of fewest lines, then the first; sure ones before unsure ones.

    Sure single lines win against everything, so what overlaps them goes first. The others are
    settled within chains of overlapping paragraphs, not within whole texts.
    """
    text = Window.partitionBy("row").orderBy("paragraph")
    single = F.when(F.col("sure") & (F.col("n") == 1), 1)
    covered = F.lit(False)
    for n in range(1, _WRAPPED + 1):
        covered = F.when(F.col("n") == n, F.count(single).over(text.rangeBetween(0, n - 1)) > 0).otherwise(covered)
    left = judged.withColumn("covered", covered).where("not covered or (sure and n = 1)").drop("covered")
    reach = F.max(F.col("paragraph") + F.col("n")).over(text.orderBy("paragraph", "n").rowsBetween(Window.unboundedPreceding, -1))
    chained = left.withColumn("opens", F.coalesce(F.col("paragraph") >= reach, F.lit(True)).cast("int"))
    chained = chained.withColumn("chain", F.sum("opens").over(text.orderBy("paragraph", "n").rowsBetween(Window.unboundedPreceding, 0)))
    found = F.struct((~F.col("sure")).alias("unsure"), "n", "paragraph", "family", "probability", "similarity")
    overlaps = "exists(kept, y -> x.paragraph < y.paragraph + y.n and y.paragraph < x.paragraph + x.n)"
    apart = F.expr(f"aggregate(found, slice(found, 1, 0), (kept, x) -> if({overlaps}, kept, concat(kept, array(x))))")
    each = chained.groupBy("row", "id", "chain").agg(F.array_sort(F.collect_list(found)).alias("found"))
    return each.select("id", F.explode(apart).alias("one")).select("id", "one.*")


def notices(docs: DataFrame, sample: int = 2000, least: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, paragraph, family, probability, similarity) of the licence notices in all texts.

    ``paragraph`` is the number of the first line, from 0. Of overlapping notices the one of fewest lines counts. ``similarity`` is the share of a known notice's
    words and word pairs that the paragraph holds, for the best notice of its family; below ``least``, or with a
    probability that isn't believed, the family is ``unknown``: the paragraph speaks of licences, copyright
    or permissions in words of its own. ``sample`` bounds the ordinary
    paragraphs to learn from: the first ones of so many documents, chosen by a hash of the id, and as many that
    have a telling word but less than half of what confirms a notice, chosen by a hash of their words. Null and
    empty texts have no paragraphs, repeated rows give repeated results, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shares = [(family, F.size(F.array_intersect("terms", F.array(*map(F.lit, terms)))) / len(terms)) for family, terms in _notice_terms(spark)]
    told = staged(_paragraphs(texts), "paragraphs")

    chosen = texts.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    first = texts.join(F.broadcast(chosen), "id", "left_semi").select(F.split("text", "\n", 2)[0].alias("line")).where(f"not line rlike '{TELLING}'")
    talk = told.where("n = 1").select("words").distinct().withColumn("terms", F.expr(_terms("words"))).where(F.greatest(*(share for _, share in shares)) < least / 2)
    talk = talk.select("words").orderBy(F.xxhash64("words"), "words").limit(sample)
    model = NoticeClassifier(spark, staged(first.select(words_of(F.col("line")).alias("words")).union(talk), "ordinary"))

    scored = model.scored(told).withColumn("terms", F.expr(_terms("words")))
    similar = F.coalesce(F.greatest(*(F.when(F.col("family") == family, share) for family, share in shares)), F.lit(0.0))
    scored = scored.withColumn("similarity", similar).drop("words", "terms")
    judged = scored.withColumn("sure", (F.col("probability") >= model.believed) & (F.col("similarity") >= least)).where("sure or n = 1")
    named = judged.withColumn("family", F.when(F.col("sure"), F.col("family")).otherwise(UNKNOWN))
    return _apart(staged(named, "judged")).select(F.col("id").alias(id_col), "paragraph", "family", "probability", "similarity")


def _notice_terms(spark: SparkSession) -> list[tuple[str, list[str]]]:
    """The words and word pairs of each known notice."""
    return [tuple(row) for row in _known(spark).select("family", F.expr(_terms("words"))).collect()]
