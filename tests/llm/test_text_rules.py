"""Quality rules, languages and tool calls on small made-up rows."""

from __future__ import annotations

import json
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language import best_path, identify_languages
from quarry.llm.quality import RULES, binomial_at_most, choose_cutoffs, judge_documents
from quarry.llm.tool_calls import canonical, check_schema, fault, link_tool_calls
from quarry.session import job_folder

WORD = r"[^\x20\x09-\x0D]+"


def brute_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_quality_counts_and_base_rule(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "  \x0b", "a b c d e f g h", "a b c d e f g h i", "x " * 30, plain, plain + "\n" + plain,
             "é# <b>\n\né# <b>\r\n é# <b>", plain + " w3 w4 w5 w6 w7 w8 w9 w10 w11", "n " * 12_000]
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, words int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = judge_documents(docs, labels, job_folder(spark, "test-quality")).collect()
    assert {r["doc_id"]: r[1:6] for r in rows} == {i: brute_counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] == (not r["base_failed"])
    assert judge_documents(docs.limit(0), labels, job_folder(spark, "test-quality")).count() == 0


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    good = [(i, " ".join(f"w{i}{j}" for j in range(30)), "en") for i in range(3000)]
    junk = [(i, " ".join(f"w{i}{j}$$$" for j in range(30)), "en") for i in range(3000, 3100)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.range(3100).select(F.col("id").alias("doc_id"), (F.col("id") < 3000).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in judge_documents(docs, labels, job_folder(spark, "test-quality")).filter("kept").collect()}
    assert kept == set(range(3000))


def test_small_strata_get_cutoffs(spark):
    rows = [(i, " ".join(f"w{i}{j}" + "$" * (i % 10 == 0) for j in range(30)), "abcd"[i // 10 % 4]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 > 0).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in judge_documents(docs, labels, job_folder(spark, "test-quality")).filter("kept").collect()}
    assert kept == {i for i in range(1000) if i % 10}


def test_a_rule_that_good_documents_break_leaves_the_others_their_cutoffs(spark):
    # A tenth of the good documents has a symbol in every word; none repeats words.
    good = spark.range(3000).select(F.lit("en").alias("stratum"), *(
        (F.when(F.col("id") % 10 == 0, 0.9).otherwise(0.0) if rule == "symbols_per_word" else F.lit(0.0)).alias(rule)
        for rule in RULES))
    found = choose_cutoffs(good, 1, 0.02, 0.05).first().asDict()
    assert found == {"stratum": "en"} | {f"{rule}_cutoff": 1.0 if rule == "symbols_per_word" else cutoffs[-1]
                                         for rule, cutoffs in RULES.items()}


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10), (3, 400), (9, 1000), (40, 5000), (5, 5)]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", binomial_at_most(F.col("k"), F.col("n"), 0.01))
    for r in rows.collect():
        exact = sum(math.comb(r["n"], i) * 0.01**i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert math.isclose(r["p"], exact if r["k"] < 0.01 * r["n"] else 1.0, rel_tol=1e-9)


def test_languages_of_plain_and_mixed_texts(spark):
    english, german, russian = "the house of the river was there ", "das haus und der fluss nicht ", "это дом у реки "
    examples = spark.createDataFrame(
        [(lang, text * 30) for lang, text in (("en", english), ("de", german), ("ru", russian))], "lang string, text string")
    texts = [english * 3, german.upper() * 3, russian, english * 9 + german * 4, None, "", "12 + 3 ½ — …", "日本 語", german * 9000]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r["doc_id"]: r for r in identify_languages(docs, examples).collect()}
    assert [rows[i]["lang_pred"] for i in (0, 1, 2, 3, 4, 5, 6, 8)] == ["en", "de", "ru", "en", "und", "und", "und", "de"]
    assert rows[7]["lang_pred"] in ("en", "de", "ru") and rows[3]["spans"] == 2
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in identify_languages(docs, examples.limit(0)).collect()} == {"und"}


def test_best_path_equals_trying_every_path():
    from itertools import product

    pick = np.random.default_rng(5)
    bounds = np.array([0, 6, 6, 7, 12])
    scores = pick.normal(0, 2, (12, 3)).astype(np.float32)
    labels = best_path(scores, bounds, 1.5)
    for a, b in zip(bounds, bounds[1:]):
        value = lambda path: sum(scores[a + i, s] for i, s in enumerate(path)) - 1.5 * sum(
            x != y for x, y in zip(path, path[1:]))
        best = max(map(value, product(range(3), repeat=int(b - a))))
        assert math.isclose(value(labels[a:b]), best, abs_tol=1e-4)


def test_tool_calls_are_linked_and_checked(spark):
    schema = {"find": {"type": "object", "required": ["q"], "additionalProperties": False,
                       "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}
    # Chat turns made up for the test.
    rows = [(1, 1, "call", "c", "find", '{"q": "é", "n": 2}', "b", None), (1, 2, "call", "b", "find", '{"q":"x"}', "a", None),
            (1, 3, "call", "a", "find", '{"n": true, "q": ""}', None, None), (1, 4, "result", "c", None, None, None, "done"),
            (1, 5, "result", "lost", None, None, None, "?"), (2, 1, "call", "a", "find", "{", "a", None),
            (2, 2, "call", "d", "other", None, "gone", None), (None, 1, "call", "a", None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, call_id string, tool string, "
                                           "arguments string, after_id string, content string")
    found = link_tool_calls(messages, schema, job_folder(spark, "test-calls")).collect()
    assert [(r["conv_id"], r["call_id"], r["depth"], r["status"]) for r in found] == [
        (1, "a", 0, "arguments.n is not of type integer"), (1, "b", 1, "no result"), (1, "c", 2, "ok"),
        (1, "lost", 0, "no call"), (2, "a", -1, "circle"), (2, "d", 0, "unknown tool")]
    record = next(r["record"] for r in found if r["call_id"] == "c")
    assert record == canonical(json.loads(record)) and '"arguments":{"n":2,"q":"é"}' in record
    assert link_tool_calls(messages.limit(0), schema, job_folder(spark, "test-calls")).count() == 0


def test_plain_messages_are_carried_along(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "s", None, None, None, "Be brief."), (1, 1, "user", "u", None, None, None, "Hé?"),
            (1, 2, "call", "a", "t", "{}", None, None), (1, 3, "result", "a", None, None, None, "done"),
            (1, 4, None, None, None, None, None, None), (1, 4, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, call_id string, tool string, "
                                           "arguments string, after_id string, content string")
    found = link_tool_calls(messages, {"t": {"type": "object"}}, job_folder(spark, "test-calls")).collect()
    assert [(r["turn"], r["status"]) for r in found] == [
        (0, "message"), (1, "message"), (2, "ok"), (4, "message"), (4, "message")]
    assert found[1]["record"] == '{"content":"Hé?","role":"user"}'


def test_schema_faults():
    assert fault([1, "a"], {"type": "array", "items": {"type": "integer"}}) == "arguments[1] is not of type integer"
    assert fault({}, {"type": "object", "required": ["a"]}) == "arguments lacks a"


def test_arguments_that_cannot_be_written_are_reported(spark):
    # Made-up arguments: a number beyond a double, half a character, deep nesting.
    bad = ['{"x": 1e999}', '{"x": "\\ud800"}', "[" * 100_000, '{"x": NaN}']
    rows = [(1, i, "call", f"c{i}", "t", a, None, None) for i, a in enumerate(bad)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, call_id string, tool string, "
                                           "arguments string, after_id string, content string")
    found = link_tool_calls(messages, {"t": {"type": "object"}}, job_folder(spark, "test-calls")).collect()
    assert [r["status"] for r in found] == ["arguments are not JSON"] * len(bad)
    assert fault(None, {"type": ["string", "null"]}) is None and fault(2.0, {"type": "integer"}) is None
    assert fault(True, {"type": ["integer", "string"]}) == "arguments is not of type integer or string"


def test_schema_keywords_and_number_forms():
    assert canonical({"b": 1.0, "a": [-0.0, 1e20]}) == canonical({"a": [0, 10**20], "b": 1}) != canonical({"a": [0, 10**20], "b": True})
    assert fault(True, {"enum": [1]}) and fault(1.0, {"enum": [1]}) is None and fault("1", {"const": 1})
    assert fault({"x": 5}, {"additionalProperties": {"maximum": 4}}) == "arguments.x breaks maximum 4"
    assert fault("abc", {"maxLength": 3, "pattern": "^a", "minimum": 9}) is None and fault([], {"minItems": 1})
    with pytest.raises(ValueError, match="unsupported keyword oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})


def test_links_and_order_equal_a_plain_linker(spark):
    # Random chat turns made up for the test; some calls use later calls, unknown ones or each other.
    pick = random.Random(8)
    rows = []
    for conversation in range(25):
        for turn in range(pick.randrange(14)):
            role = pick.choice(["call", "call", "call", "result", "user"])
            name = pick.choice("abcdefgh")
            rows.append((conversation, turn, role, name if role != "user" else f"u{turn}", "t" if role == "call" else None,
                         None, pick.choice([None, *"abcdefgh"]) if role == "call" else None, f"text {turn}"))
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, call_id string, tool string, "
                                           "arguments string, after_id string, content string").repartition(3)
    expected = []
    for conversation in range(25):
        mine = [r for r in rows if r[0] == conversation]
        calls, results = {}, {}
        for r in mine:
            if r[2] != "user":
                (calls if r[2] == "call" else results).setdefault(r[3], r)
        found = [(r[1], 0, r[1], r[3], "message") for r in mine if r[2] == "user"]
        found += [(r[1], 0, r[1], name, "no call") for name, r in results.items() if name not in calls]
        for name, call in calls.items():
            chain = [call]
            while chain[-1][6] in calls and len(chain) <= len(calls):
                chain.append(calls[chain[-1][6]])
            if len(chain) > len(calls):
                found.append((call[1], -1, call[1], name, "circle"))
            else:
                found.append((max(r[1] for r in chain), len(chain) - 1, call[1], name, "ok" if name in results else "no result"))
        expected += [(conversation, depth, turn, name, status) for _, depth, turn, name, status in sorted(found)]
    records = link_tool_calls(messages, {"t": {}}, job_folder(spark, "test-calls")).collect()
    assert [(r["conv_id"], r["depth"], r["turn"], r["call_id"], r["status"]) for r in records] == expected


def test_scripts_and_single_letters(spark):
    words = {"en": "the house ", "ka": "\u10d4\u10e0\u10d7\u10d8 ", "th": "\u0e1a\u0e49\u0e32\u0e19 ", "hi": "\u0928\u092e\u0938 "}
    examples = spark.createDataFrame([(lang, text * 40) for lang, text in words.items()], "lang string, text string")
    # Other words in the same scripts: no n-gram was learned, only the script tells.
    texts = ["\u10e1\u10d0\u10e5", "\u0e04\u0e19", "\u0917\u0930", "\u00b5", "\u00aa \u00ba", "\u00a7 \u00d7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["lang_pred"] for r in identify_languages(docs, examples).orderBy("doc_id").collect()]
    assert found[:3] == ["ka", "th", "hi"] and found[3] == found[4] == "en" and found[5] == "und"
