"""Joins of rows with their groups where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most groups that are broadcast: those that hold at least this fraction of all rows.
LARGE_GROUPS = 100_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Give every row the columns of its group, found by ``key``.

    ``groups`` has one row per key, with its number of rows as ``group_size``; ``total`` is the
    number of all rows.  Large groups are few, so they are broadcast and their rows stay where
    they are; no task gets all rows of one."""
    is_large = F.col("group_size") * LARGE_GROUPS >= total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(groups.where(~is_large), key))
