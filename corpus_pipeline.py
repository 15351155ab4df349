"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes what the one before kept, read back from Parquet, and passes on documents
with the same columns; the last returns the pieces of the packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.llm.quality import quality_column
from schemaward.llm.queries import packed_pieces
from schemaward.llm.secret_scan import redaction_column
from schemaward.llm.simhash import keep_one_of_each
from schemaward.session import write_intermediate


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(quality_column(F.col("text"))["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts, and count the characters of changed texts anew."""
    found = docs.select(F.struct("*").alias("document"), redaction_column(F.col("text")).alias("redacted"))
    new = {
        "text": F.coalesce("redacted", "document.text"),
        "n_chars": F.coalesce(F.length("redacted").cast("long"), "document.n_chars"),
    }
    return found.select(*[new.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents left into sequences of 2,048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = write_intermediate(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
