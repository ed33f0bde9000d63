"""Mine phrases whose words occur together more often than their parts suggest.

Counting every run of up to five words would shuffle the corpus several times over, and nearly all
runs are rare. Dynamic itemset counting avoids that: the corpus is cut into shards that are scanned
in a circle, and all phrase lengths are counted side by side. A longer phrase joins in as soon as
both phrases that it contains, without its last and without its first word, have been seen often
enough. It is then counted for one full circle, and so once in every shard.

Tasks learn which phrases are frequent from a table of fixed size, indexed by hash, that holds the
scan from which a phrase counts as frequent. Two phrases that share a place only cause needless
counting: the counts themselves go by the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from kestrel.llm.text import as_bytes, steps, whole_text
from kestrel.session import materialize

#: Scans that a phrase is counted in; also the number of shards.
SHARDS = 2
#: Places in the table of frequent phrases, as a power of two; one byte each.
TABLE_BITS = 24
#: Language of documents that name none.
NO_LANGUAGE = "und"

NEVER = 255
_STEP_BYTES = 8 << 20
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BREAKS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_WORD = ~_BREAKS & ~np.isin(_BYTES, np.frombuffer(b" \t", np.uint8))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def _hashes(words: pa.Array) -> np.ndarray:
    """A number for each word, from its bytes and their places. Words that share one also share a place
    in the table of frequent phrases, which changes no count.

    Powers run on from word to word; the inverse power of its start makes a word's sum that of a word alone.
    """
    words = words.cast(pa.large_binary())
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8).astype(np.uint64)
    powers = np.full(len(data) + 1, _FACTOR)
    np.multiply.accumulate(powers, out=powers)
    data += np.uint64(1)
    data *= powers[:-1]
    sums, filled = np.zeros(len(sizes), np.uint64), sizes > 0
    if filled.any():
        sums[filled] = np.add.reduceat(data, starts[filled])
    powers[0], powers[1:] = 1, _INVERSE
    np.multiply.accumulate(powers, out=powers)
    return sums * powers[starts]


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase with one more word."""
    return (phrase ^ (phrase >> np.uint64(29))) * _FACTOR + word


def _place(phrase: np.ndarray, bits: int) -> np.ndarray:
    return ((phrase ^ (phrase >> np.uint64(31))) * _FACTOR) >> np.uint64(64 - bits)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, with the piece and the text that each lies in."""
    data = np.frombuffer(b"\n".join(as_bytes(texts)), np.uint8)
    inside = np.concatenate(([False], _WORD[data], [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    offsets = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ends - starts)))
    letters = _LOWER[data[inside[1:-1]]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    piece = np.cumsum(_BREAKS[data], dtype=np.int64)[starts]
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    return words, piece, np.searchsorted(np.cumsum(sizes + 1), starts, side="right")


def _encoded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense numbers for the keys, and the distinct keys."""
    found = pa.array(keys).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_numpy()


def _phrases_of(texts: pa.Array, langs: pa.Array, since: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that this scan covers, one batch per phrase length."""
    bits = len(since).bit_length() - 1
    words, piece, text = _words(texts)
    if not len(words):
        return
    langs = langs.dictionary_encode()
    words = words.dictionary_encode()
    word, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    own_lang = langs.indices.to_numpy().astype(np.int64)[text]
    single, pairs = _encoded(own_lang * len(known) + word)
    word_hash = _hashes(known)
    lang_hash = _hashes(langs.dictionary)
    pair_hash = _longer(lang_hash[pairs // len(known)], word_hash[pairs % len(known)])
    phrase, frequent = pair_hash[single], since[_place(pair_hash, bits)][single]

    def rows(size: int, at: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        counts = np.bincount(number)
        first = np.zeros(len(counts), np.int64)
        first[number] = at
        first, counts = first[counts > 0], counts[counts > 0]
        parts = [known.take(pa.array(word[first + i])) for i in range(size)]
        joined = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
        lang = langs.dictionary.take(pa.array(own_lang[first]))
        return pa.RecordBatch.from_arrays(
            [lang.cast(pa.string()), pa.array(np.full(len(first), size, np.int32)), joined.cast(pa.string()), pa.array(counts)],
            ["lang", "size", "phrase", "n"],
        )

    if scan < shards:
        yield rows(1, np.arange(len(word)), single)
    number = single
    for size in range(2, longest + 1):
        # Both shorter phrases must be frequent by now; each lies within one piece.
        both = (frequent[:-1] <= scan) & (frequent[1:] <= scan) & (piece[:-1] == piece[1:] if size == 2 else True)
        at = np.flatnonzero(both)
        if not len(at):
            return
        active = np.maximum(frequent[at], frequent[at + 1]).astype(int)
        last = at + size - 1
        own, _ = _encoded(number[at] * len(pairs) + single[last])
        counted = scan < active + shards
        if counted.any():
            yield rows(size, at[counted], own[counted])
        number, longer = np.zeros(len(word), np.int64), _longer(phrase[at], word_hash[word[last]])
        number[at], phrase[at] = own, longer
        frequent = np.full(len(word), NEVER, np.uint8)
        # Sharing a place with an earlier one makes no phrase frequent before it is counted.
        frequent[at] = np.maximum(since[_place(longer, bits)], active)


def _scan(docs: DataFrame, since, scan: int, shards: int, longest: int) -> DataFrame:
    """Counts of one scan, by language and phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in steps(batch["text"], _STEP_BYTES):
                yield from _phrases_of(texts, batch["lang"].slice(done, len(texts)), since.value, scan, shards, longest)
                done += len(texts)

    shard = docs.where(F.col("shard") == scan % shards).select("text", "lang")
    counts = shard.mapInArrow(run, "lang string, size int, phrase string, n long")
    return materialize(_summed(counts), f"phrase-counts-{scan}")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _places(phrases: DataFrame, bits: int) -> np.ndarray:
    """Places of some phrases in the table of frequent ones; no more than the table has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words = pc.split_pattern(batch["phrase"], " ")
            word, ends = _hashes(words.flatten()), np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
            at, own = np.concatenate(([0], ends[:-1])), _hashes(batch["lang"])
            while (left := np.flatnonzero(at < ends)).size:
                own[left] = _longer(own[left], word[at[left]])
                at[left] += 1
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_place(own, bits)).astype(np.int64))], ["place"])

    return phrases.select("lang", "phrase").mapInArrow(run, "place long").distinct().toArrow()["place"].to_numpy()


def count_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", least: int = 100, longest: int = 5,
    shards: int = SHARDS, table_bits: int = TABLE_BITS,
) -> DataFrame:
    """Every phrase of up to ``longest`` words with at least ``least`` occurrences: lang, size, phrase, n,
    and ``words``, the number of all words in its language.

    Words are lower-cased (A-Z only) and split at blanks; a phrase crosses neither ``.,;:!?`` nor a
    line end. Null texts are empty, a null language is ``und``, and repeated rows each count.
    """
    rows = docs.select(
        whole_text(text).alias("text"), F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(shards)).alias("shard"),
    )
    since = np.full(1 << table_bits, NEVER, np.uint8)
    scans, frequent, scan, latest = [], [], 0, 0
    while scan < latest + shards and scan < NEVER - 1:
        sent = docs.sparkSession.sparkContext.broadcast(since)
        scans.append(_scan(rows, sent, scan, shards, longest))
        scan += 1
        # These scans hold all counts of a phrase so far, and after its full circle its exact total.
        so_far = _summed(reduce(DataFrame.unionByName, scans[-shards:])).where(F.col("n") >= least)
        frequent.append(materialize(so_far, f"frequent-phrases-{scan}"))
        places = _places(frequent[-1].where(F.col("size") < longest), table_bits)
        new = places[since[places] == NEVER]
        if len(new):
            since, latest = since.copy(), scan
            since[new] = scan
        sent.unpersist()
    counted = reduce(DataFrame.unionByName, frequent).groupBy("lang", "size", "phrase").agg(F.max("n").alias("n"))
    words = reduce(DataFrame.unionByName, scans[:shards]).where("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    return counted.join(words, "lang")


def mine_phrases(docs: DataFrame, top: int = 2000, **options) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    A phrase is cut in two at its weakest place, where its count ``a``, those of its parts ``l`` and
    ``r``, and all words ``n`` of the language give the lowest ``floor(1000 * a * n / (l * r))``. A phrase that
    never occurs outside a longer frequent one is left out. Options are those of ``count_phrases``.
    """
    known = materialize(count_phrases(docs, **options), "phrases")
    words = F.split("phrase", " ")
    candidates = known.where("size > 1")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))))
    covered = candidates.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = candidates.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < n").drop("longer")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.col("words").alias("total"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("words"))
    cuts = cuts.select("lang", "phrase", "a", "total", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = cuts.withColumn(
        "score", F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(total as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    weakest = exact.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    scored = weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
