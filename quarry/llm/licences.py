"""Licence notices in texts, found through a positional index of their rarest words.

A text is first read as one character per word: words of the licence notices have a
character of their own, all others share one. How many texts hold a word gives its weight.
Only the ``LOOKED_UP`` rarest licence words of each text are looked up in the index, which
lists the notices that use a word and where. Words of one notice that agree on where it
would begin mark its place; it counts if its key phrase stands there too and the words that
agree make up ``AGREEMENT`` of the weight that was looked up.

Everything runs as DataFrame expressions. The index is as large as the notices given.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKED_UP = 8
AGREEMENT = 0.5

# Phrases that name a licence wherever they stand, and the licence's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices by which texts state their licence: label, notice, and the phrase it must hold.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with "
                 "the license", "apache license version 2"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "permission to use copy modify"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
]

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every character that stands for a word takes two bytes, so places can be sliced as bytes.
OTHER = "·"
FIRST_CODE, LAST_CODE = 0x100, 0x7FF
KELVIN = "\u212a"
INDEX_SCHEMA = ("array<struct<entry:int,base:boolean,label:string,code:string,at:int,weight:double,phrase:string,"
                "key_at:int,words:array<struct<code:string,weight:double>>>>")


def word_codes(texts: Sequence[str]) -> dict[str, str]:
    """A character for each word of ``texts``, the most used words first."""
    counts = Counter(word for text in texts for word in text.split())
    if len(counts) > LAST_CODE - FIRST_CODE + 1:
        raise ValueError(f"the notices use {len(counts)} different words, over {LAST_CODE - FIRST_CODE + 1}")
    return {word: chr(FIRST_CODE + i) for i, (word, _) in enumerate(counts.most_common())}


def coded(text: Column, codes: dict[str, str]) -> Column:
    """``text`` as one character per word (null: no words)."""
    # Of all characters beyond ASCII, only the Kelvin sign has a lower-case form within it.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit("å")))
    words, characters = F.array(*map(F.lit, codes)), F.array(*map(F.lit, codes.values()))
    return F.array_join(F.transform(F.array_remove(F.split(lower, NO_WORD), ""), lambda w: F.when(
        w.isin(*codes), F.get(characters, F.array_position(words, w).cast("int") - 1)).otherwise(F.lit(OTHER))), "")


def _index(spark: SparkSession, phrases: dict[str, str], notices: Sequence[tuple[str, str, str]], codes: dict[str, str],
           weights: dict[str, float]) -> DataFrame:
    """One row per word to look up: its character and place (at) in an entry, the label, the
    key phrase and its place, and, for notices, the characters and weights of all words."""
    def row(entry, label, text, key, at, base):
        line, phrase = ("".join(codes[w] for w in t.split()) for t in (text, key))
        return {"entry": entry, "base": base, "label": label, "code": line[at], "at": at, "weight": weights[line[at]],
                "phrase": phrase, "key_at": line.index(phrase), "words": [{"code": c, "weight": weights[c]} for c in line]}

    rows = []
    for text, label in phrases.items():
        rarest = max(text.split(), key=lambda w: weights[codes[w]])
        rows.append(row(len(rows), label, text, text, text.split().index(rarest), True))
    for entry, (label, text, key) in enumerate(notices, len(rows)):
        rows += [row(entry, label, text, key, at, False) for at in range(len(text.split()))]
    # One literal of text plans much faster than thousands of numbers and characters.
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), INDEX_SCHEMA))).withColumn(
        "key", F.col("phrase").cast("binary"))


def scan_licences(docs: DataFrame, folder: str, phrases: dict[str, str] | None = None,
                  notices: Sequence[tuple[str, str, str]] | None = None) -> DataFrame:
    """The licences that each text of ``docs`` (doc_id, text) names.

    ``phrases`` are found wherever their words stand in a row; ``notices`` through the index.
    Both hold lower-case words between single spaces. Returns, per row, doc_id, n_words,
    n_base (places of phrases), first_word and last_word (their smallest and largest start,
    words counted from 0, or null), base_labels, labels (those of notices too; both sorted and
    joined by commas) and score: the best agreement of a notice, 1 for a phrase, else 0. A
    null text has no words. Repeated rows are scanned alike; other columns are ignored.
    ``folder`` is a new shared folder for the coded texts.
    """
    spark = docs.sparkSession
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    codes = word_codes([*phrases, *(text for _, text, _ in notices)])
    line = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), coded(F.col("text"), codes).alias("line"))
    line.write.parquet(f"{folder}/lines")
    lines = spark.read.schema(line.schema).parquet(f"{folder}/lines")

    present = F.array_distinct(F.split(F.replace("line", F.lit(OTHER), F.lit("")), ""))
    used = dict(lines.select(F.explode(present).alias("code")).groupBy("code").count().collect())
    texts = lines.count()
    weights = {code: math.log1p(texts / (1 + used.get(code, 0))) for code in codes.values()}
    by_weight = F.array(*map(F.lit, sorted(weights, key=weights.get, reverse=True)))
    rare = F.slice(F.filter(by_weight, lambda code: F.contains("present", code)), 1, LOOKED_UP)

    index = _index(spark, phrases, notices, codes, weights)
    anchors = "".join({codes[max(text.split(), key=lambda w: weights[codes[w]])] for text in phrases})
    reach = max(len(text.split()) for text in (*phrases, *(text for _, text, _ in notices)))

    def looked_at(word: Column) -> Column:
        """A word's place, and the bytes of the words around it, so that the line stays behind."""
        first = F.greatest(word["place"] - reach, F.lit(0))
        near = F.substring("bytes", 2 * first + 1, 2 * (word["place"] + reach - first))
        return F.struct(word["code"].alias("code"), word["place"].alias("place"), first.alias("first"), near.alias("near"))

    placed = F.transform(F.split("line", ""), lambda c, i: F.struct(c.alias("code"), i.alias("place")))
    chosen = F.filter(placed, lambda w: (w["code"] != OTHER) & F.contains(F.concat(F.col("rare"), F.lit(anchors)), w["code"]))
    words = (lines.withColumn("present", F.array_join(present, "")).filter("present <> ''")
             .withColumns({"bytes": F.col("line").cast("binary"), "rare": F.array_join(rare, "")})
             .select("row", "rare", F.inline(F.transform(chosen, looked_at))))
    start = F.col("place") - F.col("at")
    key_start = start + F.col("key_at")
    # The key phrase is checked first, so only words of places that hold it are counted.
    matched = words.join(F.broadcast(index), "code").filter(
        (F.col("base") | F.contains("rare", "code")) & (key_start >= 0)
        & (F.substring("near", 2 * (key_start - F.col("first")) + 1, F.octet_length("key")) == F.col("key")))
    looked_up = F.aggregate(F.filter("words", lambda w: F.contains("rare", w["code"])), F.lit(0.0), lambda t, w: t + w["weight"])
    places = matched.groupBy("row", "entry", "base", "label", start.alias("start")).agg(
        F.sum("weight").alias("agreed"), F.first(looked_up).alias("looked_up"))
    share = F.when(F.col("base"), 1.0).otherwise(F.least(F.col("agreed") / F.col("looked_up"), F.lit(1.0)))
    base_start = F.when(F.col("base"), F.col("start")).cast("long")
    found = places.withColumn("share", share).filter(F.col("share") >= AGREEMENT).groupBy("row").agg(
        F.count_if("base").alias("n_base"), F.min(base_start).alias("first_word"), F.max(base_start).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("share").alias("score"))

    def joined(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias(labels)

    return lines.select("doc_id", "row", F.length("line").cast("long").alias("n_words")).join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
