"""Exact byte-pair encoding of many words at once, for vocabulary files of the tokenizers library.

White space separates words for these vocabularies, so a text's ids are those of its
pieces (see ``text_columns.spaced_cuts``). Plain pieces are cut further into runs of
letters, digits or signs. Each distinct piece of a batch is encoded once: plain words by
merging all of them in step with NumPy, anything else (other scripts, apostrophes,
special tokens, very long words) by the library itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from quarry.llm.text_columns import WHITE, binary_array, distinct, repeat_ranges, spaced_cuts

# Kinds of bytes: signs, letters (with the bytes of two-byte Latin letters), digits, white
# space, and those whose pieces only the library can split.
SIGN, LETTER, DIGIT, SPACE, UNUSUAL = range(5)
KINDS = np.full(256, UNUSUAL, np.uint8)
KINDS[33:127] = SIGN
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
KINDS[WHITE] = SPACE
KINDS[ord("'")] = KINDS[ord("|")] = UNUSUAL
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

LONGEST_MERGED = 48
NO_RANK = np.int32(2**31 - 1)

# Pieces that hold one run of letters, digits or signs, as the merges take them.
_LETTERS = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,%d}" % (LONGEST_MERGED // 2)
_SIGNS = rb"[!-&(-/:-@\[-`{}~]{1,%d}" % LONGEST_MERGED
PLAIN_ENDED = re.compile(rb"%s|[0-9]|%s" % (_LETTERS, _SIGNS))
PLAIN_SPACED = re.compile(rb" ?(?:%s|[0-9]{1,%d}|%s)" % (_LETTERS, LONGEST_MERGED, _SIGNS))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordMerges:
    """Byte-pair merges of a vocabulary, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.width = max(vocabulary.values()) + 1
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int32)
        self.last = np.array([vocabulary[c + word_end] for c in characters], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        rows_by_size = np.argsort(sizes, kind="stable")
        groups, flat = [], []
        for rows in np.array_split(rows_by_size, max(1, len(words) // 4096)):
            if not len(rows):
                continue
            ids, used = self._merge(data, starts[rows], sizes[rows])
            groups.append(rows)
            flat.append(ids)
            counts[rows] = used
        order = np.concatenate(groups) if groups else np.zeros(0, np.int64)
        ids = np.concatenate(flat) if flat else np.zeros(0, np.int32)
        grouped = np.cumsum(counts[order]) - counts[order]
        begin = np.empty(len(words), np.int64)
        begin[order] = grouped
        return ids[repeat_ranges(begin, counts)], counts

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        width = int(sizes.max())
        column = np.arange(width)
        inside = column < sizes[:, None]
        symbols = np.where(inside, self.inner[data[np.minimum(starts[:, None] + column, len(data) - 1)]], -1)
        rows = np.arange(len(sizes))
        symbols[rows, sizes - 1] = self.last[data[starts + sizes - 1]]
        symbols = np.hstack([symbols, np.full((len(sizes), 1), -1, symbols.dtype)]).astype(np.int32)
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        done_symbols, done_rows = [], []
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            over = best == NO_RANK
            if over.any():
                done_symbols.append(symbols[over])
                done_rows.append(rows[over])
                keep = ~over
                rows, symbols, ranks, at, best = rows[keep], symbols[keep], ranks[keep], at[keep], best[keep]
                every = np.arange(len(rows))
                if not len(rows):
                    break
            # Close the gap right of the merged pair, then rank its two new neighbour pairs.
            moved = np.arange(symbols.shape[1] - 1) > at[:, None]
            symbols[:, :-1] = np.where(moved, symbols[:, 1:], symbols[:, :-1])
            symbols[every, at] = self.merged[best]
            symbols[:, -1] = -1
            ranks[:, :-1] = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_RANK
            ranks[every, at] = self._rank(symbols[every, at], symbols[every, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[every, before] = np.where(
                at > 0, self._rank(symbols[every, before], symbols[every, at]), ranks[every, before])
        final = np.full((len(sizes), width + 1), -1, np.int32)
        for group, kept in zip(done_rows, done_symbols):
            final[group, :kept.shape[1]] = kept
        used = final >= 0
        return final[used], used.sum(1)


class PieceEncoder:
    """Token ids of text columns, equal to the library's own for each whole text."""

    def __init__(self, path: str, remembered: int = 150_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.merges = WordMerges(model["vocab"], model["merges"], self.word_end)
        self.size = max([self.merges.width - 1, *(t["id"] for t in spec["added_tokens"])]) + 1
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bounds of the pieces of all texts that are encoded on their own."""
        cut = spaced_cuts(data, offsets)
        if not len(data):
            return np.zeros(1, np.int64)
        kinds = KINDS[data]
        lead = np.flatnonzero(data == 0xC3)
        if len(lead):
            # U+00C0 to U+00FF are letters but for the two signs of multiplication and division.
            after = data[np.minimum(lead + 1, len(data) - 1)]
            lead = lead[(after != 0x97) & (after != 0xB7)]
            kinds[lead] = kinds[lead + 1] = LETTER
        # Pieces with anything unusual stay whole.
        starts = np.flatnonzero(cut)
        unusual = np.flatnonzero(kinds == UNUSUAL)
        held = np.unique(np.searchsorted(starts, unusual, "right") - 1)
        change = np.empty(len(data), bool)
        change[0] = False
        np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
        white = kinds == SPACE
        if self.word_end:
            change[1:] &= ~white[:-1]
            change |= kinds == DIGIT
            change[1:] &= ~(white[:-1] & (kinds[1:] == DIGIT))
        else:
            # The last of several white space characters goes with what follows if it is a space.
            change[1:] &= data[:-1] != 32
            last = np.zeros(len(data), bool)
            last[1:-1] = white[1:-1] & white[:-2] & ~white[2:]
            ends = offsets[1:-1]
            last[ends[ends > 0] - 1] = False
            change = np.where(white, last, change)
        for i in held.tolist() if len(held) < 64 else ():
            change[starts[i]:starts[i + 1] if i + 1 < len(starts) else len(data)] = False
        if len(held) >= 64:
            stops = np.append(starts[1:], len(data))
            change[repeat_ranges(starts[held], stops[held] - starts[held])] = False
        return np.append(np.flatnonzero(cut | change), len(data))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        plain = PLAIN_ENDED.fullmatch if self.word_end else PLAIN_SPACED.fullmatch
        out: list[bytes] = [b""] * len(pieces)
        words = list(map(bytes.lstrip, pieces)) if self.word_end else pieces
        merged = [i for i, w in enumerate(words) if plain(w)]
        if merged:
            chosen = [words[i] for i in merged]
            if self.word_end:
                chosen = [w.lower() if w.isascii() else w.decode().lower().encode() for w in chosen]
            ids, counts = self.merges.encode(chosen)
            raw = ids.astype("<u4").tobytes()
            ends = (np.cumsum(counts) * 4).tolist()
            for i, a, b in zip(merged, [0, *ends], ends):
                out[i] = raw[a:b]
        if len(merged) < len(pieces):
            done = set(merged)
            rest = [i for i in range(len(pieces)) if i not in done]
            texts = [pieces[i].decode("utf-8", "replace") for i in rest]
            for i, coded in zip(rest, self.library.encode_batch_fast(texts, add_special_tokens=False)):
                out[i] = np.array(coded.ids, "<u4").tobytes()
        return out

    def lookup(self, pieces: list[bytes]) -> list[bytes]:
        """``encode_pieces`` with a bounded memory of the pieces met first."""
        out = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(out) if ids is None]
        found = self.encode_pieces([pieces[i] for i in missing])
        for i, ids in zip(missing, found):
            out[i] = ids
        room = self.remembered - len(self.known)
        if room > 0:
            self.known.update((pieces[i], ids) for i, ids in zip(missing[:room], found))
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray, lookup=None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offset of each text in them.

        ``lookup`` gives the ids of distinct pieces; by default this encoder's own.
        """
        if self.word_end:
            # Special tokens hold a bar; beside one, case still matters.
            data = data if (data == ord("|")).any() else LOWER[data]
        bounds = self.cuts(data, offsets)
        if len(bounds) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        codes, pieces = distinct(binary_array(data, bounds))
        coded = (lookup or self.lookup)(pieces)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        table = np.frombuffer(b"".join(coded), "<u4")
        lengths = sizes[codes]
        ids = table[repeat_ranges((np.cumsum(sizes) - sizes)[codes], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.searchsorted(bounds, offsets)]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, loaded once per Python process."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
