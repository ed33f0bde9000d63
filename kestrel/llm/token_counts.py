"""Token counts with a cache of digests.

A count depends only on the text's normal form and on the tokenizer. Both are reduced to
SHA-256 digests, and a Parquet table keeps the count of every pair seen so far. A run joins
its documents to that table, encodes each distinct text that is missing once, and appends
the new counts, so later runs pay only for texts that are new.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm.text import steps, whole_text
from kestrel.session import path_exists

CACHE_SCHEMA = "content binary, tokenizer binary, n_tokens long"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer, texts: pa.Array) -> np.ndarray:
    """Number of tokens of each text."""
    found = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return np.fromiter(map(len, found), np.int64, len(texts))


def _lengths_by_word(tokenizer, texts: pa.Array) -> np.ndarray:
    """The same for texts whose words can be encoded apart: each distinct word is encoded once."""
    words = pc.split_pattern(texts, " ")
    word = words.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
    so_far = np.concatenate(([0], np.cumsum(_lengths(tokenizer, word.dictionary)[word.indices.to_numpy()])))
    return np.diff(so_far[ends], prepend=0)


def _counter(spark: SparkSession, definition: str, by_word: bool):
    shared = spark.sparkContext.broadcast(definition)  # a vocabulary file of a few MB
    lengths = _lengths_by_word if by_word else _lengths

    def count(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(shared.value)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[lengths(tokenizer, part) for part in steps(texts)]]))

    return F.arrow_udf(count, "long").asNondeterministic()


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache: str,
    *,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    fold_space: bool = False,
    by_word: bool = False,
) -> DataFrame:
    """Columns ``keep`` of every row with its ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is a JSON file of the tokenizers library, read on the driver.
    ``cache`` is the folder of the digest table; it is created at the first run. Set
    ``fold_space`` for tokenizers that read any run of white space as one space, so texts
    that differ only there share an entry. Set ``by_word`` for those that also split at white space and
    give it no token: then every word counts the same in any text, and a repeated one is encoded only once.

    Special strings in a text count as the library counts them; none are added, and texts
    are never cut or padded. A null text counts as an empty one, with 0 tokens. Repeated
    rows, null ids and further columns are harmless: rows are matched by content alone.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = F.unhex(F.lit(hashlib.sha256(definition.encode()).hexdigest()))

    normal = F.regexp_replace(whole_text(text), r"[ \t\n\x0B\f\r]+", " ") if fold_space or by_word else whole_text(text)
    content = F.unhex(F.sha2(normal, 256)).alias("content")

    missing = docs.select(content, normal.alias("normal"))
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        missing = missing.join(known.select("content"), "content", "left_anti")
    missing = missing.dropDuplicates(["content"])
    missing.select(
        "content", version.alias("tokenizer"), _counter(spark, definition, by_word)("normal").alias("n_tokens")
    ).write.mode("append").parquet(cache)

    # Two runs that start together may both append a text; their counts are equal.
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
        F.octet_length(whole_text(text)).cast("long").alias("n_bytes"), content,
    )
    return rows.join(counts, "content").select("kept.*", "n_bytes", "n_tokens")
