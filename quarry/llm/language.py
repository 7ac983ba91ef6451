"""Language of texts, also mixed ones, from labelled examples.

Each word gets a score per learned language from its byte n-grams; the script of a word
rules out languages that are not written in it. The Viterbi algorithm then labels the words
of a text with the most likely sequence of languages, where every switch costs a penalty,
so that single odd words do not break a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_columns import WHITE, binary_array, spaced_cuts, text_slices

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
SWITCH = 12.0
TRAINING_DOCS = 2_000
UNKNOWN = "und"

# First code point of each stretch of characters and its script; 0 is Latin, signs and digits.
SCRIPT_STARTS = [
    (0x000, 0), (0x370, 1), (0x400, 2), (0x530, 3), (0x590, 4), (0x600, 5), (0x700, 6),  # Greek to Syriac
    (0x750, 5), (0x780, 7), (0x7C0, 0), (0x8A0, 5),  # Arabic, Thaana
    (0x900, 8), (0x980, 9), (0xA00, 10), (0xA80, 11), (0xB00, 12), (0xB80, 13), (0xC00, 14),  # Devanagari to Telugu
    (0xC80, 15), (0xD00, 16), (0xD80, 17), (0xE00, 18), (0xE80, 19), (0xF00, 20), (0x1000, 21),  # Kannada to Burmese
    (0x10A0, 22), (0x1100, 23), (0x1200, 24), (0x13A0, 0), (0x1780, 25), (0x1800, 0),  # Georgian, Hangul, Ethiopic, Khmer
    (0x1C90, 22), (0x1CC0, 0), (0x1F00, 1), (0x2000, 0), (0x2D00, 22), (0x2D30, 0),  # Georgian capitals, old Greek
    (0x3040, 26), (0x3100, 0), (0x3130, 23), (0x3190, 0), (0x3400, 27), (0xA000, 0),  # Japanese syllables, Hangul, Han
    (0xAC00, 23), (0xD7B0, 0), (0xF900, 27), (0xFB00, 0),
]
SCRIPT_COUNT = max(script for _, script in SCRIPT_STARTS) + 1

# Lower case for A-Z, and a plain space for all ASCII white space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[WHITE] = 32
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[0xC3:0xF5] = True


def letter_marks(data: np.ndarray) -> np.ndarray:
    """Marks of the first bytes of letters in folded UTF-8, and of some signs beyond ASCII."""
    marks = LETTERS[data]
    # Of the characters that begin with 0xC2, only these three are letters: ª µ º.
    at = np.flatnonzero(data[:-1] == 0xC2)
    marks[at[np.isin(data[at + 1], (0xAA, 0xB5, 0xBA))]] = True
    return marks


def scripts_of(data: np.ndarray) -> np.ndarray:
    """The script of each character at its first byte; 0 at all other bytes."""
    scripts = np.zeros(len(data), np.int64)
    firsts, numbers = (np.array(column) for column in zip(*SCRIPT_STARTS))
    wide = np.append(data, np.zeros(2, np.uint8)).astype(np.int64)
    for low, high, size in ((0xCD, 0xE0, 2), (0xE0, 0xF0, 3)):
        at = np.flatnonzero((data >= low) & (data < high))
        code = (wide[at] & (0x1F if size == 2 else 0x0F)) << 6 | wide[at + 1] & 0x3F
        if size == 3:
            code = code << 6 | wide[at + 2] & 0x3F
        scripts[at] = numbers[np.searchsorted(firsts, code, "right") - 1]
    return scripts


def gram_buckets(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, places in ``data`` and buckets of the n-grams within one word."""
    word_end = np.repeat(np.append(starts[1:], len(data)), np.diff(np.append(starts, len(data))))
    wide = data.astype(np.uint64)
    for size in SIZES:
        if len(data) < size:
            continue
        at = np.flatnonzero(word_end[:len(data) - size + 1] >= np.arange(size, len(data) + 1))
        code = np.full(len(at), size, np.uint64)
        for step in range(size):
            code = code * np.uint64(257) + wide[at + step]
        yield at, (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def training_rows(is_held_out: Column, docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled documents of each language, chosen by a hash of their id."""
    labelled = docs.filter(F.col("lang").isNotNull() & ~is_held_out)
    shares = {r["lang"]: min(1.0, per_language / r["n"])
              for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return labelled.select("lang", "text")
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    return labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")


def train(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, the score of each n-gram bucket and the languages of each script.

    ``examples`` has lang and text. What reaches the driver is a fixed number of counts
    for each language, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_slices(batches):
            for lang, a, b in zip(rows.column(0).to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                text = FOLDED[data[a:b]]
                counts = totals.setdefault(lang, np.zeros(BUCKETS + SCRIPT_COUNT, np.int64))
                if len(text):
                    starts = np.flatnonzero(spaced_cuts(text, np.array([0, len(text)])))
                    for _, buckets in gram_buckets(text, starts):
                        counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                    counts[BUCKETS:] += np.bincount(scripts_of(text)[letter_marks(text)], minlength=SCRIPT_COUNT)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int64()),
                 "n": counts[used]})

    rows = (examples.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + SCRIPT_COUNT, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"]) if len(rows) else []] = rows["n"]
    grams = counts[:BUCKETS] + 0.5
    scores = np.log(grams / grams.sum(0)) if languages else grams
    scores -= scores.max(1, keepdims=True) if languages else 0
    scripts = counts[BUCKETS:]
    written = scripts >= 0.01 * scripts.sum(0)
    written[~written.any(1)] = True  # a script that no example uses says nothing
    return languages, scores.astype(np.float32), written


def best_path(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """The most likely language of every word; texts are ``scores[bounds[i]:bounds[i + 1]]``.

    All texts advance word by word together, the longest first.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = bounds[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    running = np.searchsorted(-sizes, -np.arange(int(sizes[0])), "left")
    leader = np.zeros(len(scores), np.int8)
    jumped = np.zeros(scores.shape, bool)
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for step, active in enumerate(running.tolist()):
        now, at = value[:active], firsts[:active] + step
        best = now.argmax(1)
        jump = now[np.arange(active), best][:, None] - switch
        leader[at] = best
        jumped[at] = now < jump
        now -= now.max(1, keepdims=True)
        np.maximum(now, -switch, out=now)
        now += scores[at]
        if step + 1 == len(running) or running[step + 1] < active:
            ended = slice(running[step + 1] if step + 1 < len(running) else 0, active)
            labels[at[ended]] = now[ended].argmax(1)
    state = np.zeros(len(sizes), np.int64)
    for step in range(len(running) - 1, -1, -1):
        active = running[step]
        at = firsts[:active] + step
        fresh = running[step + 1] if step + 1 < len(running) else 0
        state[fresh:active] = labels[at[fresh:]]
        labels[at] = state[:active]
        state[:active] = np.where(jumped[at, state[:active]], leader[at], state[:active])
    return labels


def identify_languages(docs: DataFrame, examples: DataFrame, switch: float = SWITCH) -> DataFrame:
    """The main language of each text of ``docs`` (doc_id, text), learned from ``examples``.

    The main language has the most letters in words labelled with it; ``score`` is its
    share of all letters. Texts that are null or have no letter get ``und`` and score 0,
    as do all texts if there are no examples; ``has_letter`` tells these apart. Repeated
    rows stay; other columns are ignored. Returns doc_id, lang_pred, score, spans (the
    number of single-language passages) and has_letter.
    """
    languages, grams, written = train(examples)
    sent = docs.sparkSession.sparkContext.broadcast((grams, written))

    def has_letter(text: bytes) -> bool:
        return any(map(str.isalpha, text.decode("utf-8", "replace")))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, written = sent.value
        for rows, data, offsets in text_slices(batches):
            data = FOLDED[data]
            starts = np.flatnonzero(spaced_cuts(data, offsets))
            bounds = np.searchsorted(starts, offsets)
            found = np.full(rows.num_rows, -1)
            shares, spans = np.zeros(rows.num_rows), np.zeros(rows.num_rows, np.int64)
            ascii_letters = np.add.reduceat(
                np.append((data >= 97) & (data <= 122), False).astype(np.int64), offsets[:-1])
            lettered = (ascii_letters > 0) & (np.diff(offsets) > 0)
            # Without a-z, only a look at the characters tells letters from signs.
            for i in np.flatnonzero(~lettered).tolist():
                lettered[i] = has_letter(data[offsets[i]:offsets[i + 1]].tobytes())
            if languages and len(starts):
                coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
                codes = coded.indices.to_numpy()
                words = coded.dictionary
                _, ends, raw = words.buffers()
                ends = np.frombuffer(ends, np.int64)[:len(words) + 1]
                scores, letters = word_scores(np.frombuffer(raw, np.uint8)[:ends[-1]], ends, grams, written)
                labels = best_path(scores[codes], bounds, switch)
                weight = letters[codes]
                row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
                totals = np.bincount(row * len(languages) + labels, weight, rows.num_rows * len(languages))
                totals = totals.reshape(-1, len(languages))
                every = totals.sum(1)
                found = np.where(every > 0, totals.argmax(1), -1)
                shares = np.where(every > 0, totals.max(1) / np.maximum(every, 1), 0.0)
                change = np.append(True, (labels[1:] != labels[:-1]) | (row[1:] != row[:-1]))
                spans = np.bincount(row[change], minlength=rows.num_rows)
                signs = (found >= 0) & ~lettered
                found[signs], shares[signs], spans[signs] = -1, 0.0, 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0), "lang_pred": [languages[i] if i >= 0 else UNKNOWN for i in found],
                "score": shares, "spans": spans, "has_letter": lettered})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans long, has_letter boolean")


def word_scores(data: np.ndarray, ends: np.ndarray, grams: np.ndarray,
                written: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores per language and the number of letters of each word ``data[ends[i]:ends[i + 1]]``."""
    starts = ends[:-1]
    word = np.repeat(np.arange(len(starts)), np.diff(ends))
    scores = np.zeros((len(starts), grams.shape[1]), np.float32)
    for at, buckets in gram_buckets(data, starts):
        for language in range(grams.shape[1]):
            scores[:, language] += np.bincount(word[at], grams[buckets, language], len(starts))
    letters = np.bincount(word, letter_marks(data), len(starts))
    scores[letters == 0] = 0
    scripts = np.maximum.reduceat(scripts_of(data), starts)
    return scores - 30 * ~written[scripts], letters
