"""Byte-pair encoding and decoding with a compiled lexicon of the corpus's frequent words.

The frequent words and their token ids form a minimal acyclic transducer: words share
prefixes and suffixes, and the outputs on a word's path add up to its number, which finds
its ids. Each Python worker memory-maps the transducer from a file. Words outside it are
merged exactly, so the ids equal the library's whatever the lexicon holds.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import PieceEncoder, byte_characters, encoder
from quarry.llm.text_columns import binary_array, text_slices
from quarry.session import job_folder

LEXICON_WORDS = 30_000
# Counts are told apart in this many steps between one power of two and the next.
COUNT_STEPS = 8
LONGEST_WORD = 64
HELD_BYTES = 64 << 20
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of sorted distinct words.

    Edges are sorted by state and byte. The outputs on a word's path sum to its place in
    the list. State ``root`` is the start; ``final`` marks the states in which words end.
    """
    states: dict[tuple, int] = {}
    totals: list[int] = []
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    previous = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            ends, edges = path.pop()
            state = (ends[0], tuple(edges))
            if state not in states:
                states[state] = len(totals)
                totals.append(ends[0] + sum(totals[target] for _, target in edges))
            path[-1][1].append((previous[len(path) - 1], states[state]))

    for word in words:
        close(len(os.path.commonprefix([previous, word])))
        path.extend(([False], []) for _ in range(len(word) + 1 - len(path)))
        path[-1][0][0] = True
        previous = word
    close(0)
    keys, targets, outputs = [], [], []
    root = len(totals)
    for (ends, edges), state in [*states.items(), ((path[0][0][0], tuple(path[0][1])), root)]:
        before = int(ends)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            outputs.append(before)
            before += totals[target]
    final = np.array([ends for ends, _ in states] + [path[0][0][0]], np.int64)
    return {"keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64),
            "outputs": np.array(outputs, np.int64), "final": final, "root": np.array([root])}


def compile_lexicon(words: list[bytes], encode: PieceEncoder) -> bytes:
    """The transducer from ``words`` to their ids as one block of bytes."""
    words = sorted(set(words))
    ids = encode.encode_pieces(words)
    ends = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
    arrays = compile_words(words) | {"ends": ends, "ids": np.frombuffer(b"".join(ids), np.uint8)}
    table = json.dumps({k: [v.dtype.str, len(v)] for k, v in arrays.items()}).encode()
    head = len(table).to_bytes(8, "little") + table
    return head + bytes(-len(head) % 8) + b"".join(v.tobytes() for v in arrays.values())


class Lexicon:
    """A compiled lexicon, memory-mapped from an unnamed temporary file of this worker."""

    def __init__(self, compiled: bytes):
        self.file = tempfile.TemporaryFile()
        self.file.write(compiled)
        self.file.flush()
        view = mmap.mmap(self.file.fileno(), 0, access=mmap.ACCESS_READ)
        size = int.from_bytes(view[:8], "little")
        place = -(-(8 + size) // 8) * 8
        self.arrays = {}
        for name, (kind, count) in json.loads(view[8:8 + size]).items():
            self.arrays[name] = np.frombuffer(view, kind, count, place)
            place += self.arrays[name].nbytes

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None for words outside the lexicon."""
        a = self.arrays
        if not len(a["keys"]) or not words:
            return [None] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        state = np.full(len(words), a["root"][0])
        number = np.zeros(len(words), np.int64)
        alive = np.arange(len(words))
        for step in range(int(sizes.max()) + 1):
            ended = sizes[alive] == step
            alive = alive[~ended]
            if not len(alive):
                break
            key = state[alive] * 256 + data[starts[alive] + step]
            at = np.minimum(np.searchsorted(a["keys"], key), len(a["keys"]) - 1)
            known = a["keys"][at] == key
            state[alive[~known]] = -1
            alive, at = alive[known], at[known]
            state[alive] = a["targets"][at]
            number[alive] += a["outputs"][at]
        found = (state >= 0) & (a["final"][state] > 0)
        ends, ids = a["ends"], a["ids"].tobytes() if len(words) > 1000 else a["ids"]
        first, last = ends[np.where(found, number, 0)].tolist(), ends[np.where(found, number + 1, 0)].tolist()
        return [bytes(ids[i:j]) if hit else None for hit, i, j in zip(found.tolist(), first, last)]


def add_counts(tables: list[pa.Table]) -> pa.Table:
    """One row for each word of ``tables`` (word, n), with the sum of its counts."""
    total = pa.concat_tables(tables).group_by("word").aggregate([("n", "sum")])
    return total.select(["word", "n_sum"]).rename_columns(["word", "n"])


def frequent_words(docs: DataFrame, vocabulary: str, most: int = LEXICON_WORDS) -> list[bytes]:
    """About ``most`` pieces of all texts, the most frequent ones (fewer if there are fewer).

    Every piece counts, also one that is rare in each part of the corpus. Tasks add up
    their counts before they send them on, in parts if there are very many pieces. A
    histogram of the counts tells which pieces are frequent enough, so only these reach the
    driver. Of the last step that is taken, a share is chosen by hash. Pieces over
    ``LONGEST_WORD`` bytes are left out; they are merged exactly.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = encoder(vocabulary).cuts
        held: list[pa.Table] = []
        for _, data, offsets in text_slices(batches):
            coded = binary_array(data, cut(data, offsets)).dictionary_encode()
            counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            held.append(pa.table({"word": coded.dictionary.cast(pa.binary()), "n": counts}))
            if sum(table.nbytes for table in held) > HELD_BYTES:
                held = [add_counts(held)]
                if held[0].nbytes > HELD_BYTES // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from add_counts(held).to_batches()

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    spark, path = docs.sparkSession, f"{job_folder(docs.sparkSession, 'lexicon')}/words"
    step = F.floor(F.log2("n") * COUNT_STEPS).cast("int")
    counted.filter(F.octet_length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n")).select(
        "word", "n", step.alias("step")).write.parquet(path)
    words = spark.read.schema("word binary, n long, step int").parquet(path)
    left, chosen = most, F.lit(False)
    for at, n in sorted(words.groupBy("step").count().collect(), reverse=True):
        if n > left:
            chosen = (F.col("step") > at) | ((F.col("step") == at) & (F.pmod(F.xxhash64("word"), F.lit(n)) < left))
            break
        left, chosen = left - n, F.col("step") >= at
    found = words.filter(chosen).select("word", "n").collect()
    return [bytes(row["word"]) for row in sorted(found, key=lambda row: (-row["n"], bytes(row["word"])))]


_LEXICONS: dict[str, Lexicon] = {}


def encode_documents(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text) with a byte-level vocabulary.

    Special tokens are not added but are recognised in a text, as the library does. A null
    text counts as empty. Repeated rows and rows without an id are kept; other columns are
    ignored. Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).
    """
    spark = docs.sparkSession
    compiled = compile_lexicon(frequent_words(docs, vocabulary, lexicon_words), encoder(vocabulary))
    sent = spark.sparkContext.broadcast(compiled)
    name = hashlib.sha256(compiled).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _LEXICONS:
            _LEXICONS.clear()
            _LEXICONS[name] = Lexicon(sent.value)
        coder = LexiconEncoder(encoder(vocabulary), _LEXICONS[name])
        for rows, data, offsets in text_slices(batches):
            ids, ends = coder.encode(data, offsets)
            raw, bounds = memoryview(ids.tobytes()), ends.tolist()
            spans = list(zip(bounds, bounds[1:]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0), "n_tokens": np.diff(ends),
                "ids_sha256": [hashlib.sha256(raw[a * 4:b * 4]).hexdigest() for a, b in spans],
                "decoded_sha256": [hashlib.sha256(coder.decode(ids[a:b])).hexdigest() for a, b in spans]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED)


class LexiconEncoder:
    """Encodes by lexicon first and by exact merges for the words it lacks; decodes ids."""

    def __init__(self, merging: PieceEncoder, lexicon: Lexicon):
        self.merging, self.lexicon = merging, lexicon
        self.tokens = token_bytes(merging)

    def lookup(self, pieces: list[bytes]) -> list[bytes]:
        out = self.lexicon.find(pieces)
        missing = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(missing, self.merging.lookup([pieces[i] for i in missing])):
            out[i] = ids
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offset of each text in them."""
        return self.merging.encode(data, offsets, self.lookup)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ids stand for, in UTF-8; broken characters become U+FFFD."""
        raw = b"".join(map(self.tokens.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").encode()


def token_bytes(merging: PieceEncoder) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary."""
    values = {c: b for b, c in enumerate(byte_characters())}
    tokens = [merging.library.id_to_token(i) or "" for i in range(merging.size)]
    return [bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for t in tokens]
