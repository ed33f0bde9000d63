"""Byte-level BPE encoding by speculation, and decoding.

For each word the longest vocabulary entry is taken again and again. That guess is right
exactly if no merge could have joined any two neighbours at the time both existed, which is
tested for all adjacent pairs of all new words in a few NumPy steps. Only words that fail are
merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm.text import list_array, steps, whole_text

#: How the byte-level pre-tokenizer splits a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same for texts of ASCII characters alone.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Characters outside these ranges may belong to other classes in another Unicode version;
#: texts that have some are split by the tokenizers library itself.
SETTLED = regex.compile(r"[\x00-ԯ‐-⁤₠-₿ぁ-ゖァ-ヺ一-龥]*")
#: Bytes of text that are split into words at once; the words take some ten times as much.
STEP_BYTES = 1 << 20
#: Words whose encoding a worker remembers before it starts afresh.
MEMO_WORDS = 200_000
#: Words of up to this many bytes are merged side by side in tables of so many words, which fit a core's cache.
TABLE_BYTES, TABLE_WORDS = 32, 2048
#: Stands between words that are looked up together; UTF-8 never has this byte.
BETWEEN = b"\xff"
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of every token id of a definition, special tokens included."""
    letters, vocabulary = byte_letters(), spec["model"]["vocab"]
    out = [b""] * (1 + max(chain(vocabulary.values(), (t["id"] for t in spec["added_tokens"]))))
    for token, i in vocabulary.items():
        out[i] = bytes(letters[c] for c in token)
    for token in spec["added_tokens"]:
        out[token["id"]] = token["content"].encode()
    return out


class SpeculativeBpe:
    """Encoder for one byte-level BPE definition of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.bytes_of = token_bytes(spec)
        size = len(self.bytes_of)
        self.size = size + 1  # the id beyond all others fills up short rows
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        own = set(vocabulary.values()).difference(self.special.values())
        self.id_of = {self.bytes_of[i]: i for i in sorted(own)}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # merge[(left, right)] = (rank, joined); the rank is also the time at which the joined token appears
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        self.born = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, joined = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merge[a, b] = (rank, joined)
            if self.born[joined] < 0:
                self.born[joined], self.left[joined], self.right[joined] = rank, a, b
        keys = np.array([a * self.size + b for a, b in self.merge], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merge.values()], dtype=np.int64)[order]
        self.pair_joined = np.array([j for _, j in self.merge.values()], dtype=np.int64)[order]
        self.byte_ids = np.array([self.id_of[bytes([b])] for b in range(256)], dtype=np.int64)

        # The automaton takes strings: each byte is one character here.
        self.entries = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            if BETWEEN not in token:
                self.entries.add_word(token.decode("latin-1"), i)
        self.entries.make_automaton()
        self.sound: dict[int, bool] = {}
        self.memo: dict[str, bytes] = {}  # ids of four bytes each, so that a text's ids are joined at once
        self.library_split = None

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest vocabulary entry at each position of all words, and where each word's entries end."""
        text = BETWEEN.join(words).decode("latin-1")
        found = np.fromiter(chain.from_iterable(self.entries.iter_long(text)), dtype=np.int64).reshape(-1, 2)
        word_ends = np.cumsum([len(w) + 1 for w in words]) - 1
        return found[:, 1], np.searchsorted(found[:, 0], word_ends)

    def turns(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the merge of each pair, or ``NEVER``, and what it gives."""
        key = x * self.size + y
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), self.pair_joined[at]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the neighbours ``a[i]`` and ``b[i]`` apart.

        Walks back through the merges that built both tokens. While two parts touched at
        the border, a merge of that pair with an earlier turn than the merges that took them
        away would have joined them.
        """
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_end, y_end = np.full(len(x), NEVER), np.full(len(x), NEVER)
        fine, live = np.ones(len(x), dtype=bool), np.arange(len(x))
        while len(live):
            rank, _ = self.turns(x[live], y[live])
            # Of equal pairs the left one merges first: a tie takes y's part away later than this merge.
            joined = (rank < x_end[live]) & (rank <= y_end[live]) & (rank < NEVER)
            fine[live[joined]] = False
            live = live[~joined]
            bx, by = self.born[x[live]], self.born[y[live]]
            live, bx, by = live[(bx >= 0) | (by >= 0)], bx[(bx >= 0) | (by >= 0)], by[(bx >= 0) | (by >= 0)]
            undo_x = bx > by
            ix, iy = live[undo_x], live[~undo_x]
            x_end[ix], x[ix] = bx[undo_x], self.right[x[ix]]
            y_end[iy], y[iy] = by[~undo_x], self.left[y[iy]]
        return fine

    def exact(self, word: bytes) -> list[int]:
        """Merge the earliest-ranked pair until none is left, in O(n log n)."""
        ids = [self.id_of[word[i : i + 1]] for i in range(len(word))]
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(m[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.merge.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merge[a, b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (m := self.merge.get((ids[left], ids[right]))):
                    heapq.heappush(queue, (m[0], left, ids[left], ids[right]))
        return [i for i in ids if i >= 0]

    def exact_table(self, words: list[bytes]) -> list[list[int]]:
        """The same as ``exact`` for many short words: each step makes the next merge of every word."""
        sizes = np.array([len(w) for w in words])
        column = np.arange(sizes.max() + 2)
        ids = np.full((len(words), len(column)), self.size - 1)
        ids[column < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks, joined = np.full(ids.shape, NEVER), np.zeros_like(ids)
        ranks[:, :-1], joined[:, :-1] = self.turns(ids[:, :-1], ids[:, 1:])
        out: list[list[int]] = [[]] * len(words)
        live = np.arange(len(words))
        while len(live):
            at = ranks.argmin(axis=1)  # of equal ranks the leftmost
            more = ranks[np.arange(len(live)), at] < NEVER
            for i, row, size in zip(live[~more].tolist(), ids[~more].tolist(), sizes[~more].tolist()):
                out[i] = row[:size]
            live, ids, ranks, joined, sizes, at = (a[more] for a in (live, ids, ranks, joined, sizes, at))
            row = np.arange(len(live))
            ids[row, at] = joined[row, at]
            source = np.minimum(column + (column > at[:, None]), len(column) - 1)
            ids, ranks, joined = (np.take_along_axis(a, source, axis=1) for a in (ids, ranks, joined))
            sizes = sizes - 1
            for left in (np.maximum(at - 1, 0), at):
                ranks[row, left], joined[row, left] = self.turns(ids[row, left], ids[row, left + 1])
        return out

    def is_sound(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token back."""
        if token not in self.sound:
            self.sound[token] = self.exact(self.bytes_of[token]) == [token]
        return self.sound[token]

    def learn(self, words: list[str]) -> None:
        """Encode new words: guess all, test all adjacent pairs at once, merge those that fail."""
        raw = [w.encode() for w in words]
        ids, ends = self.guess(raw)
        owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        failed = np.zeros(len(words), dtype=bool)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed[owner[inside[~self.compatible(ids[inside], ids[inside + 1])]]] = True
        unsound = [t for t in np.unique(ids).tolist() if not self.is_sound(t)]
        if unsound:
            failed[owner[np.isin(ids, unsound)]] = True
        flat, stops = ids.astype(np.int32).tobytes(), (4 * ends).tolist()
        found = [flat[a:b] for a, b in zip([0, *stops], stops)]
        packed = lambda merged: np.array(merged, np.int32).tobytes()
        wrong = np.flatnonzero(failed).tolist()
        short = sorted((i for i in wrong if len(raw[i]) <= TABLE_BYTES), key=lambda i: len(raw[i]))
        for i in wrong:
            if len(raw[i]) > TABLE_BYTES:
                found[i] = packed(self.exact(raw[i]))
        for at in range(0, len(short), TABLE_WORDS):
            table = short[at : at + TABLE_WORDS]
            for i, merged in zip(table, self.exact_table([raw[i] for i in table])):
                found[i] = packed(merged)
        self.memo.update(zip(words, found))

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text)
        if SETTLED.fullmatch(text):
            return WORDS.findall(text)
        if self.library_split is None:
            from tokenizers.pre_tokenizers import ByteLevel

            self.library_split = ByteLevel(add_prefix_space=False, use_regex=True)
        return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; special strings become their own token."""
        split = []
        for text in texts:
            if self.cut is not None and any(s in text for s in self.special):
                parts = self.cut.split(text)
                split.append([w for p in parts for w in ([p] if p in self.special else self.words(p))])
            else:
                split.append(self.words(text))
        new = set(chain.from_iterable(split)).difference(self.memo, self.special)
        if len(self.memo) + len(new) > MEMO_WORDS:  # keep all words of this step together
            self.memo.clear()
            new = set(chain.from_iterable(split)).difference(self.special)
        if new:
            self.learn(list(new))
        self.memo.update((s, np.int32(i).tobytes()) for s, i in self.special.items())
        of = self.memo.__getitem__
        return [np.frombuffer(b"".join(map(of, words)), np.int32) for words in split]


@lru_cache(maxsize=2)
def _codec(definition: str) -> SpeculativeBpe:
    return SpeculativeBpe(definition)


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> pa.Array:
    return pa.array(token_bytes(json.loads(definition)), pa.large_binary())


def _joined(lists: pa.Array, of: pa.Array) -> pa.Array:
    """The bytes of each row's tokens, end to end, as text."""
    ends = np.cumsum(np.r_[0, pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)])
    pieces = of.take(lists.flatten())  # their bytes already lie end to end; only the rows' borders are missing
    borders = np.frombuffer(pieces.buffers()[1], np.int64)[ends + pieces.offset]
    whole = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(borders), pieces.buffers()[2]])
    try:
        return whole.cast(pa.string())
    except pa.ArrowInvalid:  # a row is not UTF-8
        return pa.array([row.decode("utf-8", "replace") for row in whole.to_pylist()], pa.string())


def _shared(spark: SparkSession, vocabulary_file: str):
    with open(vocabulary_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())  # a vocabulary file of a few MB


def encode(docs: DataFrame, vocabulary_file: str, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array<int>), the BPE token ids of every whole text.

    ``vocabulary_file`` is a byte-level BPE definition (JSON) of the tokenizers library, read
    on the driver. The ids equal that library's with ``add_special_tokens=False``. A null text
    is an empty one and has no ids. A column already called ``ids`` is replaced.
    """
    shared = _shared(docs.sparkSession, vocabulary_file)

    def run(texts: pa.Array) -> pa.Array:
        codec, rows = _codec(shared.value), []
        for part in steps(texts, STEP_BYTES):
            rows.append(list_array(codec.encode(part.to_pylist()), pa.int32()))
        return pa.concat_arrays(rows) if rows else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, F.arrow_udf(run, "array<int>").asNondeterministic()(whole_text(text)))


def decode(rows: DataFrame, vocabulary_file: str, *, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``, the decoded string of every row of token ids, special tokens included.

    Bytes that are no UTF-8 become replacement characters. Null ids give an empty text. A column already called ``text`` is replaced.
    """
    shared = _shared(rows.sparkSession, vocabulary_file)

    def run(lists: pa.Array) -> pa.Array:
        return _joined(lists, _token_bytes(shared.value))

    return rows.withColumn(text, F.arrow_udf(run, "string").asNondeterministic()(F.col(ids)))
