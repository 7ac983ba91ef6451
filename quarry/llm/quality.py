"""Quality rules whose cutoffs are chosen so that good documents are rarely rejected.

Every rule compares one measure of a text with a cutoff. Documents labelled as good are the
holdout: the rules are tightened step by step in a fixed order, and a step is accepted while
an exact binomial test shows that all rules together reject fewer good documents of the
stratum than allowed. Up to the first failure the order is known beforehand, so only strata
need a (Bonferroni) correction for the number of tests. After it the other rules go on, with
a small part of the risk that is split over every choice of cutoffs. Strata with too few
labelled documents (about 220 suffice for four strata) get no cutoff.

Everything runs as DataFrame expressions; no Python touches the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
FEWEST_WORDS = 20
COPIES = 256
WHITE = r"[\x20\x09-\x0D]+"

# Measures and their cutoffs, from lenient to strict; a text above a cutoff is rejected.
# Rules that ordinary prose seldom breaks come first, as small strata may not get past a failure.
RULES = {
    "symbols_per_word": [2.0, 1.0, 0.5, 0.3, 0.2, 0.1],
    "word_length": [20.0, 16.0, 14.0, 12.0, 11.0, 10.0, 9.0, 8.0],
    "capital_share": [0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "repeated_words": [0.25, 0.2, 0.15, 0.1, 0.05],
    "repeated_lines": [0.8, 0.5, 0.3, 0.2, 0.1],
}
# Share of the risk for cutoffs that are tried after a failure.
LATER_RISK = 0.1


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, also where lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(sorted_hashes: Column) -> Column:
            def shared(x: Column, at: Column) -> Column:
                before, after = F.get(sorted_hashes, at - 1)["h"], F.get(sorted_hashes, at + 1)["h"]
                return before.eqNullSafe(x["h"]) | after.eqNullSafe(x["h"])

            return F.array_sort(F.transform(F.filter(sorted_hashes, shared), lambda x: x["i"]))

        return F.aggregate(
            let(placed, repeats), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda state, i: F.struct(
                (state["n"] + i + WINDOW - F.greatest(state["end"], i)).alias("n"), (i + WINDOW).alias("end")),
            lambda state: state["n"])

    def windows(hashed: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.size(hashed) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(hashed, i, WINDOW)))
        return F.when(F.size(hashed) > WINDOW, let(each, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def measure_texts(docs: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """Counts of each text (null: no words): doc_id, stratum, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines and n_capitals."""
    group = F.coalesce(F.col(stratum).cast("string"), F.lit("")) if stratum else F.lit("")
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id"), group.alias("stratum"), text.alias("text"),
        F.array_remove(F.split(text, WHITE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))

    def kept(characters: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")

    return split.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        kept("#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), kept("A-Z").alias("n_capitals"))


def rule_measures() -> dict[str, Column]:
    """The measure of each rule, from the counts of ``measure_texts``."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def log_factorial(n: Column) -> Column:
    """ln(n!): exact up to 20, then Stirling's series (error below 1e-11)."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n trials of chance p, where k is below n p; else 1."""
    peak = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                 + k * math.log(p) + (n - k) * math.log1p(-p))
    # Each term follows from the next higher one: C(n, j - 1) = C(n, j) j / (n - j + 1).
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"),
            (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"])
    return F.when(k < n * p, peak * total).otherwise(1.0)


def choose_cutoffs(good: DataFrame, strata: int, allowed: float, risk: float) -> DataFrame:
    """One row per stratum with the strictest safe cutoff of each rule (null: none).

    ``good`` has the stratum and the rule measures of documents labelled as good. With
    chance 1 - ``risk``, the rules together reject at most a share ``allowed`` of the good
    documents in every stratum.
    """
    # How many cutoffs of each rule a document exceeds says which choices of cutoffs reject it.
    exceeded = F.array(*(sum((F.col(rule) > c).cast("int") for c in cutoffs) for rule, cutoffs in RULES.items()))
    counts = good.groupBy("stratum", exceeded.alias("exceeded")).count().groupBy("stratum").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("exceeded", "count")).alias("kinds"))
    sizes = F.array(*(F.lit(len(cutoffs)) for cutoffs in RULES.values()))
    first = (1 - LATER_RISK) * risk / max(strata, 1)
    later = LATER_RISK * risk / max(strata, 1) / math.prod(len(cutoffs) + 1 for cutoffs in RULES.values())

    def rejected(taken: Column) -> Column:
        spare = F.zip_with(sizes, taken, lambda size, t: size - t)
        return let(spare, lambda most: F.aggregate("kinds", F.lit(0).cast("long"), lambda total, kind: total + F.when(
            F.exists(F.zip_with(kind["exceeded"], most, lambda e, m: e > m), lambda x: x), kind["count"]).otherwise(0)))

    def tighten(state: Column, rule: Column) -> Column:
        def judged(tried: Column) -> Column:
            chance = let(rejected(tried), lambda k: binomial_at_most(k, F.col("n"), allowed))
            return let(chance <= F.when(state["failed"], later).otherwise(first), lambda safe: F.struct(
                F.when(safe, tried).otherwise(state["taken"]).alias("taken"), (state["failed"] | ~safe).alias("failed")))

        return let(F.transform(state["taken"], lambda t, i: t + (i == rule).cast("int")), judged)

    steps = F.array(*(F.lit(i) for i, cutoffs in enumerate(RULES.values()) for _ in cutoffs))
    start = F.struct(F.array(*(F.lit(0) for _ in RULES)).alias("taken"), F.lit(False).alias("failed"))
    chosen = counts.select("stratum", F.aggregate(steps, start, tighten)["taken"].alias("taken"))
    return chosen.select("stratum", *(
        F.get(F.array(*map(F.lit, cutoffs)), F.get("taken", F.lit(i)) - 1).alias(f"{rule}_cutoff")
        for i, (rule, cutoffs) in enumerate(RULES.items())))


def judge_documents(docs: DataFrame, labels: DataFrame, folder: str, stratum: str | None = "lang",
                    allowed: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Measure ``docs`` (doc_id, text and the stratum's column) and decide which to keep.

    ``labels`` (doc_id, quality) marks good documents with 1; other values, nulls and
    unknown ids are ignored. A text fails outright (``base_failed``) with fewer than 20
    words or if over 30% of them lie in repeated windows. A null text has no words.
    Repeated rows are judged alike; other columns are ignored. ``folder`` is a new shared
    folder for the table of measures. Returns that table with base_failed and kept.
    """
    spark = docs.sparkSession
    measured = measure_texts(docs, stratum).withColumn(
        "base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    measured.write.parquet(f"{folder}/measures")
    table = spark.read.schema(measured.schema).parquet(f"{folder}/measures").withColumns(rule_measures())
    trusted = labels.filter(F.col("quality") == 1).select("doc_id").distinct()
    good = table.filter(~F.col("base_failed")).join(trusted, "doc_id", "left_semi")
    cutoffs = choose_cutoffs(good, good.select("stratum").distinct().count(), allowed, risk)
    passed = F.lit(True)
    for rule in RULES:
        passed = passed & F.coalesce(F.col(rule) <= F.col(f"{rule}_cutoff"), F.lit(True))
    # A stratum may hold most documents, so each one's cutoffs are copied for many tasks.
    copied = cutoffs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    salted = table.withColumn("salt", F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(COPIES)).cast("int"))
    return salted.join(copied, ["stratum", "salt"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & passed).alias("kept"), "stratum")
