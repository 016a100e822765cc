"""License scans: license phrases, and text blocks that contain a known notice.

The second part is an exact set-similarity join. Tokens are ordered by how
rare they are in the whole collection. A block that contains enough of a
notice must share one of the notice's rarest tokens (prefix filter), must be
long enough (length filter), and what follows the first shared token in both
must still suffice (positional filter). Only pairs that pass are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: every ASCII character but letters and digits.
SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Label of each license phrase.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices by which texts declare a license.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-4.0": "Licensed under the Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-notice": "Licensed under the GNU General Public License, version",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def words(text: Column) -> Column:
    """Words of a text, A-Z in lower case."""
    return F.array_remove(F.split(F.lower(text), f"[{SEPARATOR}]+"), "")


def phrase_pattern(phrases: list[str]) -> str:
    """Pattern of whole phrases with any separators between their words."""
    gap = f"[{SEPARATOR}]+"
    return f"(?i)(?<![^{SEPARATOR}])(?:{'|'.join(gap.join(p.split()) for p in phrases)})(?![^{SEPARATOR}])"


def find_notices(texts: DataFrame, notices: dict[str, str], threshold: float = 0.8, block_end: str = "\n",
                 reach: int = 0) -> DataFrame:
    """Pairs of text blocks and notices where the block holds at least
    ``threshold`` of the notice's distinct words.

    ``texts`` has ``id`` and ``text``; blocks are what lies between matches of
    ``block_end``, each with the ``reach`` words that follow it in its
    paragraph, so that a notice may run over several lines. Returns ``id``, ``label`` and ``containment``, one row per
    pair and block. Null texts match nothing.
    """
    spark = texts.sparkSession
    sets = {label: set("".join(c if c.isalnum() else " " for c in text.lower()).split()) for label, text in notices.items()}
    tokens = sorted(set().union(*sets.values()))
    counted = (texts.select(F.explode(F.split(F.lower("text"), f"[{SEPARATOR}]+")).alias("w"))
               .filter(F.col("w").isin(tokens)).groupBy("w").count())
    # At most one row per token of the notices.
    found = dict(tuple(r) for r in counted.collect())
    order = {w: i for i, w in enumerate(sorted(tokens, key=lambda w: (found.get(w, 0), w)))}
    rows = []
    for label, words_ in sets.items():
        ranks = sorted(order[w] for w in words_)
        need = math.ceil(threshold * len(ranks) - 1e-9)
        rows += [(label, ranks, need, i, r) for i, r in enumerate(ranks[:len(ranks) - need + 1])]
    prefixes = spark.createDataFrame(rows, "label string, ranks array<int>, need int, place int, rank int")
    rare = [w for w, r in order.items() if r in {x[4] for x in rows}]
    ranked = F.create_map(*[F.lit(x) for w, r in order.items() for x in (w, r)])
    # Texts and blocks without any of the rare tokens are left out before they are split.
    near = F.col("text").rlike(phrase_pattern(sorted(rare)))
    if reach:
        near = texts.filter(near).select("id", F.explode(F.split("text", r"\n\s*\n")).alias("text")).filter(near)
        lines = F.filter(F.split("text", block_end), lambda x: x.rlike(f"[^{SEPARATOR}]"))
        near = near.select("id", F.transform(lines, lambda x: F.transform(
            words(x), lambda w: F.coalesce(F.try_element_at(ranked, w), F.lit(-1)))).alias("lines"))
        near = near.select("id", F.explode(F.transform("lines", lambda x, i: F.concat(
            x, F.slice(F.flatten(F.slice("lines", i + 2, F.lit(reach))), 1, reach)))).alias("own"))
        near = near.select("id", F.array_sort(F.array_distinct(F.filter("own", lambda r: r >= 0))).alias("own"))
    else:
        near = texts.filter(near).select("id", F.explode(F.split("text", block_end)).alias("text")).filter(near)
        near = near.select("id", F.array_sort(F.array_compact(F.transform(
            F.array_distinct(words(F.col("text"))), lambda w: F.try_element_at(ranked, w)))).alias("own"))
    pairs = near.select("id", "own", F.posexplode("own").alias("at", "rank")).join(prefixes, "rank")
    shared = F.array_intersect("own", "ranks")
    pairs = pairs.filter(
        (F.size("own") >= F.col("need"))
        & (F.least(F.size("own") - F.col("at"), F.size("ranks") - F.col("place")) >= F.col("need"))
        & (F.get(shared, F.lit(0)) == F.col("rank")) & (F.size(shared) >= F.col("need")))
    return pairs.select("id", "label", (F.size(shared) / F.size("ranks")).alias("containment"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """License findings of every text.

    ``places`` lists the word positions where a phrase of ``PHRASES`` starts,
    ``phrase_labels`` their labels, ``notice_labels`` the labels of notices
    that the text contains, also over several lines, ``containment`` the best of these.
    Null texts count as empty. Rows stay one for one; rows with equal ids
    share their notices, and a null id is an id of its own.
    """
    phrases = list(PHRASES)
    pattern = phrase_pattern(phrases)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    longest = max(len(re.findall("[A-Za-z0-9]+", x)) for x in NOTICES.values())
    notices = find_notices(texts, NOTICES, threshold, "\n", longest).groupBy("id").agg(
        F.sort_array(F.collect_set("label")).alias("notice_labels"), F.max("containment").alias("containment"))

    count = F.size(F.array_remove(F.split("text", f"[{SEPARATOR}]+"), "")).cast("bigint")
    hit = F.col("text").rlike(pattern)
    none = F.array().cast("array<string>")
    df = texts.select("id", count.alias("n_words"), F.when(hit, F.split("text", pattern, -1)).otherwise(none).alias("gaps"),
                      F.when(hit, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none).alias("hits"))
    # Words before each phrase: those of the gaps and phrases to its left.
    df = df.withColumn("steps", F.zip_with("gaps", F.concat(F.array(F.lit("")), "hits"),
                                           lambda gap, h: F.size(words(gap)) + F.size(words(h))))
    places = F.aggregate(F.slice("steps", 1, F.size("hits")), F.array().cast("array<bigint>"), lambda a, x: F.concat(
        a, F.array(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)) + x)))
    labels = F.create_map(*[F.lit(x) for p, label in PHRASES.items() for x in (p, label)])
    phrase = F.transform("hits", lambda h: F.element_at(labels, F.array_join(words(h), " ")))
    df = df.withColumn("places", F.when(F.size("hits") > 0, places).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn("phrase_labels", F.array_sort(F.array_distinct(phrase))).drop("gaps", "hits", "steps")
    out = df.join(notices.withColumnRenamed("id", "notice_id"), F.col("id").eqNullSafe(F.col("notice_id")), "left")
    return out.select(F.col("id").alias(id_col), "n_words", "places", "phrase_labels",
                      F.coalesce("notice_labels", none).alias("notice_labels"),
                      F.coalesce("containment", F.lit(0.0)).alias("containment"))
