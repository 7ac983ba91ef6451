"""Token ids, files of them and packed sequences against the tokenizers library."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from quarry.llm.byte_pairs import encoder, vocabulary_path
from quarry.llm.lexicon import Lexicon, compile_lexicon, encode_documents, frequent_words
from quarry.llm.packing import pack_documents, plan_sequences
from quarry.llm.token_files import pack_segment, read_token_files, unpack_segment, write_token_files
from quarry.session import job_folder

# Made up for the test: white space, special tokens, scripts and signs that split oddly.
TEXTS = [
    "", " ", "a  b", "x   y\n", "Don't stop  I'm  ", "<|endoftext|> hi<|endoftext|>a  <|startoftext|> A|B",
    "日本語 テスト  x", "é café É × ÷", "\x1c\x1d a", "tab\t\tb\n\n\nc  d ", "x" * 100, "123 4567 ½ ²",
    "İstanbul Σας ΣΑΣ", "a  b", "🙂🙂 ok", "a\u0085  b", "ß STRASSE Ÿ µ Å", None, "word " * 6000,
    "é e", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, part int").repartition(3)


def library_ids(name: str) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def raw(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_encode_and_decode_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = {r["doc_id"]: r for r in encode_documents(docs, path, lexicon_words=5).collect()}
    for i, ids in enumerate(library_ids("byte_bpe_50k.json")):
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(raw(ids)).hexdigest()
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_words_rare_in_each_part_count_as_frequent(spark):
    texts = ["one" + " river" * 3] * 8 + ["one" + " stone" * 9]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    parts = docs.repartitionByRange(9, "doc_id")
    assert frequent_words(parts, vocabulary_path("byte_bpe_50k.json"), 3) == [b" river", b" stone", b"one"]


def test_lexicon_finds_its_words_and_no_others():
    merging = encoder(vocabulary_path("byte_bpe_50k.json"))
    words = [b" the", b" there", b" here", b" her", b"x"]
    lexicon = Lexicon(compile_lexicon(words, merging))
    assert lexicon.find(words) == merging.encode_pieces(words)
    assert lexicon.find([b"", b" th", b" theres", b"y"]) == [None] * 4
    assert Lexicon(compile_lexicon([], merging)).find(words) == [None] * 5


def test_token_files_round_trip(spark, docs):
    segments = write_token_files(docs, job_folder(spark, "test-files"), vocabulary_path("word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in read_token_files(segments).collect()}
    start = 0
    for i, ids in enumerate(library_ids("word_bpe_49k.json")):
        assert rows[i][1:] == (start, len(ids) + 1, zlib.crc32(raw([*ids, 1])))
        start += len(ids) + 1


@pytest.mark.parametrize("high", [1, 2, 1000, 2**32])
def test_segments_hold_any_ids(high):
    ids = np.random.default_rng(1).integers(0, high, 5000).astype("<u4")
    ids[::97] = 2**32 - 1
    out = unpack_segment(pack_segment(np.array([-5, 9]), np.array([0, 5000, 5000]), ids))
    assert out[0].tolist() == [-5, 9] and out[1].tolist() == [0, 5000, 5000] and (out[2] == ids).all()


def test_packing_places_every_id_once(spark, docs):
    repeated = docs.union(docs.filter("doc_id = 2"))
    rows = pack_documents(repeated, job_folder(spark, "test-packing"), vocabulary_path("word_bpe_49k.json")).collect()
    wanted = [[*ids, 1] for ids in library_ids("word_bpe_49k.json")]
    filled: dict[int, list] = {}
    for r in rows:
        ids = wanted[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(ids) == r["length"] and r["ids_crc32"] == zlib.crc32(raw(ids))
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, wanted)) + len(wanted[2])
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_two_documents_replace_the_smallest():
    # Greedy filling gives 6 + 3; 6 + 2 + 2 fills the sequence.
    runs = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(runs[runs[:, 3] == 0][:, 0].tolist()) == [2, 2, 6]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    words, pairs = vocabulary_path("word_bpe_49k.json"), vocabulary_path("byte_bpe_50k.json")
    assert encode_documents(none, pairs).count() == 0
    assert pack_documents(none, job_folder(spark, "test-packing"), words).count() == 0
    assert read_token_files(write_token_files(none, job_folder(spark, "test-files"), words)).count() == 0
