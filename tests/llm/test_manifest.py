"""The Merkle manifest against a plain computation on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest
from quarry.session import job_folder

SCHEMA = "doc_id long, lang string, text string, node string, received string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each one's siblings, level by level."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = i // 8 * 8
            proof.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc_id, lang, text, _, received in rows:
        groups.setdefault(lang, []).append((doc_id, leaf_of(doc_id, lang, text), leaf_of(doc_id, lang, received)))
    langs = sorted(groups, key=lambda g: b"" if g is None else b"+" + g.encode())
    lower = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        lower[lang] = climb([leaf for _, leaf, _ in groups[lang]])
    root, upper = climb([lower[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, upper):
        for (doc_id, leaf, claimed), proof in zip(groups[lang], lower[lang][1]):
            for left, right in proof + above:
                claimed = sha(left + claimed + right)
            found.append((doc_id, leaf, lower[lang][0], root, sha("".join(a + b for a, b in proof + above)), claimed,
                          claimed == root))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {f"l{i}": 1 + i * 3 for i in range(10)},
                                   {"en": 4100, "de": 513, None: 512, "é": 65}])
def test_manifest_equals_plain_computation(spark, sizes):
    pick = random.Random(3)
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            text = pick.choice([None, "", f"Té {doc_id}", "same"])
            rows.append((doc_id, lang, text, "extra", text if pick.random() < 0.7 or not text else text.lower()))
    rows += [(None, "en", "no id", "extra", "no id"), rows[0], rows[0]]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.audit_rows(docs, job_folder(spark, "test-manifest"), ["doc_id", "lang", "text"], {"text": "received"})
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)


def test_empty_table_and_very_long_text(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.audit_rows(none, job_folder(spark, "test-manifest"), ["text"], {}).count() == 0
    long = none.union(spark.range(2).select("id", F.lit("en"), F.repeat(F.lit("ab "), 1_000_000), F.lit(""), F.lit("")))
    rows = manifest.audit_rows(long, job_folder(spark, "test-manifest"), ["text"], {}).collect()
    assert [r["verified"] for r in rows] == [True, True] and rows[0]["leaf"] == leaf_of("ab " * 1_000_000)
