"""Passages that repeat across documents, found by sorting suffixes.

Every run of ``LENGTH`` bytes is compared with all others in the corpus. Runs have a key that
depends on their bytes alone: the smallest hash of the short strings inside. Neighbouring runs
mostly share it, so whole stretches of text travel to the task that holds their key, and only
if another text has the key too. There their suffixes are sorted deep-shallow: a multikey sort
by the first bytes, eight at a time, and blind tries for suffixes that still agree. Stretches of a
common key are first sorted where they are cut, so a passage that very many texts share travels
about once for each few thousand texts and not once for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.text import as_bytes, steps, whole_text
from kestrel.session import materialize

#: Bytes of a repeated run, of the strings hashed inside it, and of the suffixes' shallow sort.
LENGTH, GRAM, SHALLOW = 50, 16, 24
#: Text that one bucket of keys stands for, and suffix text that is sorted at once.
BUCKET_BYTES, SORT_BYTES = 16 << 20, 2 << 20
#: Stretches of one key among the texts at hand from which the key is common: a dozen ordinary ones.
COMMON_BYTES = 1 << 10
LAST = np.iinfo(np.int64).max
MIX = np.uint64(0x9E3779B97F4A7C15)


def run_keys(text: bytes) -> np.ndarray:
    """The key of the run that starts at each byte; texts below ``LENGTH`` bytes have none."""
    if len(text) < LENGTH:
        return np.array([], dtype=np.uint64)
    one = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * MIX
    two = (one[:-1] ^ (one[:-1] >> np.uint64(29))) * MIX + one[1:]
    four = (two[:-2] ^ (two[:-2] >> np.uint64(31))) * MIX + two[2:]
    eight = (four[:-4] ^ (four[:-4] >> np.uint64(30))) * MIX + four[4:]
    least = (eight[:-8] ^ (eight[:-8] >> np.uint64(32))) * MIX + eight[8:]
    least = (least ^ (least >> np.uint64(33))) * MIX
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(text) - LENGTH + 1], least[span - width :][: len(text) - LENGTH + 1])


def _short(keys: np.ndarray) -> np.ndarray:
    """Keys in four bytes. Two that fall together only send a stretch on which no other equals."""
    return ((keys * MIX) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _stretches(keys: np.ndarray) -> np.ndarray:
    """Where neighbouring runs change their key, with the first and the last place."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else np.array([0])


def _shared_keys(rows: DataFrame, buckets: int) -> DataFrame:
    """``content`` and ``keys``, the keys that each text shares with another text."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text say nothing new
        for batch in batches:
            keys, owners, row = [], [], 0
            contents = batch.column(0).to_pylist()
            for part in steps(batch.column(1)):
                for text in as_bytes(part):
                    content = contents[row]
                    row += 1
                    if content not in seen:
                        seen.add(content)
                        own = np.unique(run_keys(text))
                        keys.append(own)
                        owners.append(np.full(len(own), content))
            if len(seen) > 1 << 20:
                seen.clear()
            if keys:
                key, owner = np.concatenate(keys), np.concatenate(owners)
                bucket = (key % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                key, owner, bucket = key[order], owner[order], bucket[order]
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(key) else []
                ends = [*cuts[1:], len(key)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[cuts] if len(key) else [], pa.int64()),
                    pa.array([_short(key[a:b]).tobytes() for a, b in zip(cuts, ends)] if len(key) else [], pa.binary()),
                    pa.array([owner[a:b].tobytes() for a, b in zip(cuts, ends)] if len(key) else [], pa.binary()),
                ], ["bucket", "keys", "owners"])

    def meet(table: pa.Table) -> pa.Table:
        key, owner = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.int32), ("owners", np.int64)))
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        first = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]
        key, owner = key[first], owner[first]
        same = key[1:] == key[:-1]
        shared = np.r_[False, same] | np.r_[same, False]
        return pa.table({"content": owner[shared], "key": key[shared]})

    dealt = rows.select("content", "text").mapInArrow(deal, "bucket long, keys binary, owners binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "content long, key int").groupBy("content").agg(F.collect_list("key").alias("keys"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose key another text shares."""
    for batch in batches:
        row = 0
        ids, contents, first = (batch.column(i).to_pylist() for i in (0, 1, 4))
        for part in steps(batch.column(2)):
            out: tuple[list, ...] = ([], [], [], [], [])
            for text in as_bytes(part):
                shared = batch.column(3)[row]
                keys = run_keys(text if first[row] and shared.is_valid else b"")
                wanted = shared.values.to_numpy() if len(keys) else []
                cuts = _stretches(keys)
                for i in np.flatnonzero(np.isin(_short(keys[cuts[:-1]]), wanted)).tolist():
                    a, b = int(cuts[i]), int(cuts[i + 1])
                    for column, value in zip(out, (keys[a : a + 1].view(np.int64)[0], ids[row], contents[row], a, text[a : b + LENGTH - 1])):
                        column.append(value)
                row += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = [*(pa.array(c, k) for c, k in zip(out, kinds)), pa.nulls(len(out[0]), pa.int32())]
            yield from _settle_common(pa.RecordBatch.from_arrays(columns, ["key", "owner", "content", "start", "bytes", "stop"]))


def _settle_common(found: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The stretches, but those of common keys without runs that a smaller document in ``found`` has too.

    What is cut out comes as rows that have ``stop`` and no bytes. The smallest document that holds
    a run here keeps it, so the sort by key still finds every repeat elsewhere.
    """
    size, most = pc.binary_length(found["bytes"]).to_numpy(), SORT_BYTES // 2
    _, key, count = np.unique(found["key"].to_numpy(), return_inverse=True, return_counts=True)
    common = np.flatnonzero((count[key] > 1) & (np.bincount(key, size)[key] >= COMMON_BYTES) & (size <= most))
    common = common[np.argsort(key[common], kind="stable")]
    changed, parts = np.zeros(len(found), bool), []
    for places in np.split(common, np.flatnonzero(np.diff(np.cumsum(size[common]) // most)) + 1):
        rows = found.take(pa.array(places)).to_pylist()
        side, first, last = _repeated(np.array([r["owner"] for r in rows]), [r["bytes"] for r in rows]) if rows else ([], [], [])
        for i, own in groupby(zip(side, first, last), itemgetter(0)):
            row, at = rows[i], 0
            runs = len(row["bytes"]) - LENGTH + 1
            kept = []
            for _, a, b in own:
                if a == 0 or b + 1 == runs or b + 1 - a >= LENGTH:  # else the rest would take more bytes in two parts
                    parts.append(row | {"key": row["content"], "start": row["start"] + a, "bytes": None, "stop": row["start"] + b + LENGTH})
                    kept.append((at, a))
                    at = b + 1
            for a, b in [*kept, (at, runs)]:
                if a < b:
                    parts.append(row | {"start": row["start"] + a, "bytes": row["bytes"][a : b + LENGTH - 1]})
            changed[places[i]] = True
    yield found.filter(pa.array(~changed))
    yield pa.RecordBatch.from_pylist(parts, schema=found.schema)


def sort_suffixes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``LENGTH`` bytes, and number the groups that agree in all.

    ``words[i]`` holds the eight bytes from place i on. To the depth ``SHALLOW`` each group of equal
    prefixes is sorted by its next word. Deeper groups become blind tries: a node skips every
    word in which its suffixes all agree with the first one, and branches at the next.
    """
    order = np.argsort(words[at])
    at = at[order]
    group = np.cumsum(np.r_[False, words[at[1:]] != words[at[:-1]]])
    for depth in [*range(8, LENGTH - 8, 8), LENGTH - 8]:
        size = np.bincount(group, minlength=1)
        open_ = size[group] > 1
        if depth >= SHALLOW:
            first = at[np.r_[0, np.cumsum(size)[:-1]]]
            branches = np.bincount(group, weights=words[at + depth] != words[first[group] + depth]) > 0
            open_ &= branches[group]
        places = np.flatnonzero(open_)
        if len(places):
            own = at[places]
            at[places] = own[np.lexsort((words[own + depth], group[places]))]
            word = words[at + depth]
            new = np.r_[False, (group[1:] != group[:-1]) | (open_[1:] & (word[1:] != word[:-1]))]
            group = np.cumsum(new)
    return at, group


def _repeated(owner: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that also start in a document with a smaller key: their stretch, and the first and last of neighbours."""
    length = np.array([len(s) for s in stretches])
    begin = np.cumsum(length) - length
    flat = np.frombuffer(b"".join(stretches) + b"\0" * 8, np.uint8)
    words = np.zeros(len(flat) - 7, dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | flat[i : len(flat) - 7 + i]
    runs = length - LENGTH + 1
    stretch = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(stretch)) + np.repeat(begin - (np.cumsum(runs) - runs), runs)
    of = np.zeros(len(flat), dtype=np.int64)
    of[at] = stretch
    at, group = sort_suffixes(words, at)
    own = owner[of[at]]
    least = np.minimum.reduceat(own, np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))
    hit = np.sort(at[own > least[group]])
    side = of[hit]
    new = np.r_[True, (hit[1:] != hit[:-1] + 1) | (side[1:] != side[:-1])] if len(hit) else np.array([], bool)
    last = np.r_[new[1:], True] if len(hit) else new
    return side[new], hit[new] - begin[side[new]], hit[last] - begin[side[last]]


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a partition, some keys at a time; rows come ordered by key."""
    held: list[pa.RecordBatch] = []

    def spans(content, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(content, pa.int64()), pa.array(a, pa.int32()), pa.array(b, pa.int32())], ["content", "a", "b"])

    def settle(table: pa.Table) -> pa.RecordBatch:
        owner, content, start = (table[c].to_numpy() for c in ("owner", "content", "start"))
        side, first, last = _repeated(owner, table["bytes"].to_pylist())
        return spans(content[side], start[side] + first, start[side] + last + LENGTH)

    for batch in batches:
        settled = batch.filter(pc.is_valid(batch["stop"]))
        yield spans(settled["content"], settled["start"], settled["stop"])
        held.append(batch.filter(pc.is_null(batch["stop"])))
        if sum(b.nbytes for b in held) > SORT_BYTES:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if whole:
                yield settle(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield settle(pa.Table.from_batches(held))


def _keep(texts: pa.Array, whole: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, gone, own in zip(as_bytes(texts), whole.to_pylist(), spans.to_pylist()):
        kept, end, count = [], 0, 0
        if gone and len(text) >= LENGTH:
            own = [{"a": 0, "b": len(text)}]
        for a, b in sorted((s["a"], s["b"]) for s in own or []):
            if a > end or not count:
                kept.append(text[end:a])
                count += 1
            end = max(end, b)
        kept.append(text[end:])
        rows.append({"kept": b"".join(kept), "n_spans": count})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (binary) and ``n_spans`` of every document.

    Removes each byte that lies in a run of ``LENGTH`` bytes which also starts in a document with a
    smaller key; ``n_spans`` counts the removed stretches. Runs never cross documents and are
    judged on the input. Copies of a whole text are settled by its digest. A null text is an
    empty one; rows without a key come after all others; rows that share a key never remove
    each other's text. An empty table gives an empty result.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), whole_text(text).alias("text")).withColumn("content", F.xxhash64("text", F.crc32("text")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = rows.groupBy("content").agg(F.min(F.coalesce("key", F.lit(LAST))).alias("owner"))
    shared = _shared_keys(rows, 1 + size // BUCKET_BYTES)
    known = materialize(owners.join(shared, "content", "left"), "shared-keys")
    rows = rows.join(known, "content")  # read twice below, but Spark shuffles the texts once
    first = F.coalesce("key", F.lit(LAST)) == F.col("owner")
    # As a filter, ``first`` would become part of the join and call for a second shuffle.
    cut = rows.select("owner", "content", "text", "keys", first.alias("first"))
    spans = (
        cut.mapInArrow(_cut, "key long, owner long, content long, start int, bytes binary, stop int")
        .repartition("key").sortWithinPartitions("key").mapInArrow(_sort, "content long, a int, b int")
        .groupBy("content").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    )
    keep = F.arrow_udf(_keep, "kept binary, n_spans long").asNondeterministic()
    done = rows.drop("keys").join(spans, "content", "left").select("key", "text", keep("text", ~first, "spans").alias("out"))
    return done.select(F.col("key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "out.kept", "out.n_spans")
