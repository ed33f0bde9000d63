"""Near-duplicate texts by SimHash fingerprints, compared exactly tile by tile.

Fingerprints that differ in few bits also have similar numbers of set bits, in the whole and
in every 16-bit lane. Fingerprints with equal lane counts form a tile. Two tiles are compared
only if their counts differ by no more than the radius in total; all others cannot hold a
match. What is compared is compared in full, by exclusive-or and bit counts over NumPy blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.components import components
from kestrel.llm.text import as_bytes, steps, whole_text
from kestrel.session import materialize

SEED = 42
LANES = 4
#: Fingerprints on either side of one comparison, which takes their product in memory.
BLOCK = 2048
#: Matching pairs that are held before they are reduced to links with a group's smallest member.
HELD_PAIRS = 1 << 20


def _hashes(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()  # for bytes: A-Z only, and the white space \x20 and \x09-\x0D
    joined = b" ".join(words)
    if len(words) <= shingle:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)] if words else [], dtype=np.uint64)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    spans = zip(starts.tolist(), stops[shingle - 1 :].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype=np.uint64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text: each bit is 1 if set in over half the shingles' hashes."""
    hashes = _hashes(text, shingle)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # sums of up to 255 bits fit in a byte
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle: int = 3) -> Column:
    """The SimHash of every whole text (long). A text without words, or null, has fingerprint 0."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for part in steps(texts) for t in as_bytes(part)], pa.int64())

    return F.arrow_udf(run, "long").asNondeterministic()(whole_text(text))


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of every member of a connected group to its smallest one."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y, label = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == label).all():
            rest = label != np.arange(len(nodes))
            return nodes[rest], nodes[label[rest]]
        label = new


def _compare(radius: int):
    """Compare the home fingerprints of each tile with each other and with its visitors."""

    def near(a: np.ndarray, b: np.ndarray, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(0, len(a), BLOCK):
            for j in range(i if same else 0, len(b), BLOCK):
                x, y = a[i : i + BLOCK], b[j : j + BLOCK]
                p, q = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
                if same and i == j:
                    p, q = p[p < q], q[p < q]
                if len(p):
                    yield x[p], y[q]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, home, waiting, found, held = None, [], False, [], 0

        def settle() -> None:
            nonlocal found, held
            if found:
                found = [_stars(*(np.concatenate(side) for side in zip(*found)))]
                held = len(found[0][0])

        def match(pairs) -> None:
            nonlocal held
            for pair in pairs:
                found.append(pair)
                held += len(pair[0])
                if held > HELD_PAIRS:
                    settle()

        def batch() -> pa.RecordBatch:
            nonlocal found, held
            settle()
            a, b = found[0] if found else (np.array([], np.uint64),) * 2
            found, held = [], 0
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["u", "v"])

        for rows in batches:
            tiles, visits, prints = (rows.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            prints = prints.view(np.uint64)
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (visits[1:] != visits[:-1])) + 1
            for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tiles)]):
                if tiles[i] != tile:
                    if waiting:
                        match(near(members := np.concatenate(home), members, same=True))
                    tile, home, waiting = tiles[i], [], False
                if not visits[i]:
                    home.append(prints[i:j])
                    waiting = True
                elif home:
                    home = [np.concatenate(home)]
                    match(near(home[0], prints[i:j]))
            yield batch()
        if waiting:
            match(near(members := np.concatenate(home), members, same=True))
        yield batch()

    return run


def _offsets(radius: int, lanes: int) -> list[int]:
    """One of each two opposite steps between tiles that a match can span, as key differences."""
    near = [d for d in product(range(-radius, radius + 1), repeat=lanes) if sum(map(abs, d)) <= radius]
    return [sum(x << 6 * i for i, x in enumerate(d)) for d in near if d > (0,) * lanes]


def links(fingerprints: DataFrame, radius: int = 3, lanes: int = LANES) -> DataFrame:
    """Links ``u``, ``v`` that join all values of column ``fingerprint`` at most ``radius`` bits apart.

    The links connect exactly the fingerprints that chains of such matches connect; a dense
    group gives one link for each member and tile, not all its pairs. ``lanes`` (1, 2, 4 or 8) sets how
    finely fingerprints are divided: more lanes make smaller tiles with more neighbours.
    """
    width = 64 // lanes
    mask = (1 << width) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", width * i).bitwiseAND(F.lit(mask))) for i in range(lanes)]
    key = sum((c.cast("long") + radius) * (1 << 6 * i) for i, c in enumerate(counts))
    visits = F.array(*[F.struct(F.lit(d).cast("long").alias("step"), F.lit(d != 0).alias("visit")) for d in [0, *_offsets(radius, lanes)]])
    dealt = (
        fingerprints.select("fingerprint").distinct()
        .select("fingerprint", key.alias("key"), F.explode(visits).alias("to"))
        .select((F.col("key") - F.col("to.step")).alias("tile"), F.col("to.visit").alias("visit"), "fingerprint")
    )
    return dealt.repartition("tile").sortWithinPartitions("tile", "visit").mapInArrow(_compare(radius), "u long, v long")


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row per document: ``key``, its ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest key reachable over such links. Texts without words and
    null texts share fingerprint 0 and are linked like any other. Rows with a null key take
    part but never name a group, unless all its keys are null; repeated rows stay. An empty
    table gives an empty result.
    """
    prints = materialize(docs.select(F.col(f"`{key}`").alias("key"), fingerprint_column(text, shingle).alias("fingerprint")), "fingerprints")
    placed = _placed(prints, radius)
    named = placed.groupBy("root").agg(F.min("key").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def _placed(prints: DataFrame, radius: int) -> DataFrame:
    """The smallest key of each fingerprint, and the root fingerprint of its group."""
    roots = components(links(prints, radius))
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    return least.join(roots, least.fingerprint == roots.node, "left").select(
        "fingerprint", "key", F.coalesce("root", "fingerprint").alias("root")
    )


def keep_one(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The one with the smallest key stays; a row without a key stays only if no other has one.
    Of rows that repeat both key and text one stays.
    """
    content = F.xxhash64(whole_text(text))
    prints = materialize(docs.select(
        F.col(f"`{key}`").alias("key"), fingerprint_column(text, shingle).alias("fingerprint"), content.alias("content")
    ), "fingerprints")
    chosen = (
        prints.join(_placed(prints, radius).select("fingerprint", "root"), "fingerprint").groupBy("root")
        .agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "content")).alias("kept")).select("kept.key", "kept.content")
    )
    whole = docs.select(F.struct("*").alias("doc"), F.col(f"`{key}`").alias("own"), content.alias("own_content"))
    found = whole.join(chosen, whole.own.eqNullSafe(chosen.key) & (whole.own_content == chosen.content), "left_semi")
    return found.dropDuplicates(["own", "own_content"]).select("doc.*")
