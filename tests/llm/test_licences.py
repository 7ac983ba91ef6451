"""Licence notices against a plain search on small made-up texts."""

from __future__ import annotations

import random
import re

from quarry.llm.licences import NOTICES, PHRASES, scan_licences
from quarry.session import job_folder


def places(text: str | None) -> tuple:
    """Words of a text, and every place where a phrase stands."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_plain_search(spark):
    pick = random.Random(1)
    parts = [*PHRASES, "Under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "über", "li\u212aense", "\u212a", "mit\u212a", "ſ", "İ", "-"]
    texts = [None, "", " .. ", "CC-BY-NC", "under the mit license" * 2, "mit license " * 20_000, "x " * 9 + "cc by nc"]
    texts += [pick.choice(" -\n").join(pick.choices(parts, k=pick.randrange(40))) for _ in range(200)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", 1, None), (4, texts[4], 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, line string")
    found = scan_licences(docs, job_folder(spark, "test-licences")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert [tuple(r)[:6] for r in sorted(found, key=key)] == [(i, *places(t)) for i, t, *_ in sorted(rows, key=key)]
    for r in found:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert scan_licences(docs.limit(0), job_folder(spark, "test-licences")).count() == 0


def test_notices_are_found_within_prose(spark):
    prose = "the terms of this work and its use are as the public may see "
    texts = [prose + notice.upper().replace(" ", ", ") + ". " + prose for _, notice, _ in NOTICES] + [
        prose * 5, "a general public, a license and a gnu", "Permission is hereby granted. Free of charge: software."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in scan_licences(docs, job_folder(spark, "test-licences")).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i]["labels"].split(","), (label, found[i])
        assert found[i]["score"] >= 0.9
    assert [found[len(NOTICES) + i]["labels"] for i in range(2)] == ["", ""]
