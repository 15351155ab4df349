"""Copy a table that keeps changing while it is read.

The table is read in parts, so the parts show it at different times.  Before each part, the
place in the source's change log is noted.  Afterwards, every key that the log names after the
earliest of these places takes its latest version from the log; all other keys are as copied.
Neither the order of parts nor that of changes matters, nor do repeated or late changes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaward.session import write_intermediate
from schemaward.sources.endpoints import Endpoint


class ChangingTable(Protocol):
    """A table with a log of its changes."""

    def place(self) -> Any:
        """How far the log has come."""

    def read(self, part: Column) -> DataFrame:
        """The rows for which ``part`` holds, as they are now."""

    def log(self) -> DataFrame:
        """All changes so far: the table's columns as they became, ``removed``, true where the
        row of that key went, and ``place``, where the change stands in the log."""


def copy_changing_table(
    source: ChangingTable, parts: Iterable[Column], key: str, version: list[str], dst: Endpoint, table: str
) -> DataFrame:
    """Write to ``dst`` what ``source`` holds after its last change, and read it back.

    ``parts`` are conditions of which each row meets exactly one, and goes on doing so.
    ``version`` names the columns that order the changes of a key; of changes equal in the
    first, a removal comes last.  The log must reach back to the version before the first
    change that it received after the copy began."""
    copied, places = [], []
    for part in parts:
        places.append(source.place())
        copied.append(write_intermediate(source.read(part)))
    log = source.log()
    touched = log.where(F.col("place") > F.lit(min(places))).select(key).distinct()
    matching = F.col(f"log.{key}").eqNullSafe(F.col(f"touched.{key}"))
    changed = log.alias("log").join(touched.alias("touched"), matching, "left_semi").drop("place")
    known = reduce(DataFrame.unionByName, copied).withColumn("removed", F.lit(False)).unionByName(changed)
    first, *others = version
    latest = known.groupBy(F.col(key).alias("_key")).agg(
        F.max_by(F.struct("*"), F.struct(first, "removed", *others)).alias("row")
    )
    dst.write(latest.where("not row.removed").select("row.*").drop("removed"), table)
    return dst.read(log.sparkSession, table)
