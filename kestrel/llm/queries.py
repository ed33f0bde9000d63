"""Corpus operators applied to the tables of a data folder.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, and returns one row per
document, page, vector or finding, with digests in place of texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm import bpe, decontaminate, licenses, main_text, phrases, pii, quality, repeats, shards, simhash, token_counts, vector_codes, warc
from kestrel.llm.text import whole_text
from kestrel.session import read_table, work_path

#: Tokens that fit in a training sequence.
CONTEXT_TOKENS = 2048


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds one training sequence.

    The digest cache is new for this run; pass a lasting folder to
    ``token_counts.count_tokens`` to reuse counts between runs.
    """
    docs = read_table(spark, data_dir, "documents")
    counted = token_counts.count_tokens(docs, _vocabulary("word_bpe_49k.json"), work_path(spark, "token-counts"), by_word=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned quality rules."""
    judged = quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(_span_list("strict"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    folder = work_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in random order to sixteen shards, and return where each one lies."""
    written = shards.write_shards(read_table(spark, data_dir, "documents"), work_path(spark, "shards"))
    text = whole_text("text")
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that states a licence, with its family."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that an earlier document holds."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    found = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), keep=["label"])
    rows = found.rows.select(
        "vec_id", "label", F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "").alias("code"),
        F.aggregate("far", F.lit(0).cast("long"), lambda total, far: total + far).alias("error"),
    )
    of_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    joined = rows.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together most strongly."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts and other clutter."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
