"""Exact duplicates found through a persistent index of text digests.

The index holds one row per distinct text: its digest and the key of the row that stays.  It is
a table bucketed and sorted by digest, so new data is matched with it by a sort-merge join
that moves only the new digests.  New texts are those an anti-join leaves; they are appended.
Adding the same batch again changes nothing and gives the same result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemaward.llm.groups import join_groups
from schemaward.session import write_intermediate


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def open_index(spark: SparkSession, table: str, folder: str, buckets: int = 64) -> str:
    """Name the digest index stored in ``folder``, which is created if there is none.

    A new index gets ``buckets`` buckets; choose as many as the largest index needs, at some
    ten million texts a bucket.  An existing one must be opened with its own number."""
    spark.sql(
        f"create table if not exists {table} (digest binary, keep_id bigint) using parquet "
        f"clustered by (digest) sorted by (digest) into {int(buckets)} buckets location '{folder}'"
    )
    return table


def deduplicate(index: str, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``documents`` to the ``index`` and say which of them stay.

    One row per row of ``documents``: ``doc_id``, ``keep_id``, the key of the row that stays
    for this text, ``group_size``, the rows of ``documents`` with the text, ``kept`` and
    ``digest``, the SHA-256 of the normalised text.  Texts that the index knows from earlier
    batches are dropped; of equal new texts the row with the largest key stays, one of them if
    that key is repeated.  Rows without a key stay only where no row of their text has one,
    once a batch.  Other columns are ignored; an empty table gives no rows."""
    spark = documents.sparkSession
    rows = write_intermediate(
        documents.select(
            F.col(key).cast("long").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"),
        )
    )
    groups = write_intermediate(
        rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
    )
    _append_new(spark, index, groups.select("digest", F.col("last.doc_id").alias("keep_id")))
    decided = groups.join(spark.table(index).hint("merge"), "digest")
    return join_groups(rows, decided, "digest", rows.count()).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row").eqNullSafe(F.col("last.row")) & F.col("keep_id").eqNullSafe(F.col("last.doc_id"))).alias("kept"),
        "digest",
    )


def _append_new(spark: SparkSession, index: str, groups: DataFrame) -> None:
    """Append the digests that the index lacks, one file a bucket."""
    buckets = int(
        spark.sql(f"describe extended {index}").where("col_name = 'Num Buckets'").first()["data_type"]
    )
    new = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").write.insertInto(index)
