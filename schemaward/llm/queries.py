"""Corpus jobs over a folder with one Parquet file per table.

Each takes ``(spark, folder)``, applies one operator with its production settings to the
whole table and returns the result with digests in place of large values."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    packing,
    quality,
    secret_scan,
    simhash,
    training_shards,
    url_filter,
    vector_search,
)
from schemaward.session import checkpoint_root, temporary_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(spark: SparkSession, name: str):
    """A rank file from the folder of public tokenizers that TOKENIZER_DIR names."""
    return byte_bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode the ids again.

    Per document: number of ids, SHA-256 of the decimal ids joined by commas, and
    SHA-256 of the decoded bytes."""
    vocabulary = _vocabulary(spark, "byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select(
        "doc_id", byte_bpe.encode_column(F.col("text"), vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_column(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def pack_along_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, similar documents together."""
    return packed_pieces(_table(spark, folder, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pieces of the packed ``documents`` with the CRC-32 of their ids."""
    vocabulary = _vocabulary(documents.sparkSession, "byte_bpe_50k.tiktoken")
    return packing.pack_documents(documents, vocabulary, end_id=1).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies among all documents by fingerprints at most three bits apart."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say which ones the quality rules keep."""
    measured = quality.quality_column(F.col("text")).alias("measured")
    return _table(spark, folder, "documents").select("doc_id", measured).select("doc_id", "measured.*")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document.

    Counts and a digest of the three basic kinds (assignments, access keys, hexadecimal
    strings), and all spans as ``kind:start:end``."""
    spans = secret_scan.secrets_column(F.col("text")).alias("spans")
    found = _table(spark, folder, "documents").select("doc_id", spans)
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASIC_KINDS],
        F.sha2(_written(_of_kinds(*BASIC_KINDS)), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


BASIC_KINDS = ("assign", "access", "hex")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by a short list of rules for hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "judged.*")


URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    text = html_text.main_text_column(F.col("html")).alias("text")
    return _table(spark, folder, "pages").select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as sequences of 2,048 tokens in a random training order.

    The last sequence of a part is filled with 50256, the id that the vocabulary leaves free.
    Shards of 4,096 sequences go to a new folder under the checkpoint directory; the result
    says where each sequence lies."""
    vocabulary = _vocabulary(spark, "byte_bpe_50k.tiktoken")
    documents = _table(spark, folder, "documents")
    sequences = training_shards.token_sequences(documents, vocabulary, end_id=1, length=2048)
    target = f"{checkpoint_root(spark).rstrip('/')}/training-order-{uuid4().hex}"
    return training_shards.write_training_order(
        sequences, target, length=2048, key=20, slots_per_shard=4096, padding_id=50_256
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents whose texts are equal but for the case of A-Z, and which of them stay.

    They are the first batch of a new digest index in a temporary folder."""
    index = exact_dedup.open_index(spark, f"digests_{uuid4().hex}", temporary_folder(spark, "digest-index"))
    decided = exact_dedup.deduplicate(index, _table(spark, folder, "documents"))
    spark.sql(f"drop table {index}")  # the files stay for the result
    return decided.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
