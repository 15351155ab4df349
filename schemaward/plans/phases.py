"""Run the whole job: migrate, verify the copy, verify the histograms."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from schemaward.plans.migrate import migrate_schema
from schemaward.plans.verify import verify_copy, verify_histograms
from schemaward.sources.endpoints import Endpoint, table_names
from schemaward.sources.store import new_run_id, scan_store

PHASES = ("migrate", "verify_copy", "verify_histograms")
log = logging.getLogger(__name__)


def run_all_phases(
    spark: SparkSession,
    src: Endpoint,
    dst: Endpoint,
    store: str,
    catalog: DataFrame,
    schema: str,
    tables=None,
    mode: str = "strict",
) -> DataFrame:
    """Run the three phases in order on one session and report each.

    A phase fails on an error or on any finding; later phases are then
    ``skipped``.  Returns ``(phase, status, findings, seconds)``; ``findings`` is
    NULL for skipped phases and for a phase that raised (its error is logged).
    Only finding counts reach the driver.
    """
    names = table_names(catalog, schema, tables)
    run_id = new_run_id(spark, store)

    def migrate() -> int:
        migrate_schema(spark, src, dst, store, catalog, schema, tables, run_id=run_id)
        return 0

    def check_copy() -> int:
        return verify_copy(spark, src, dst, names, mode).count()

    def check_histograms() -> int:
        docs = scan_store(spark, store)
        # The run just written, which is also each table's latest run.
        return verify_histograms(spark, src, docs, names, run=run_id, mode=mode).count()

    rows = []
    failed = False
    for phase, step in zip(PHASES, (migrate, check_copy, check_histograms)):
        if failed:
            rows.append((phase, "skipped", None, 0.0))
            continue
        start = time.monotonic()
        try:
            n = step()
            status = "passed" if n == 0 else "failed"
        except Exception:
            log.exception("phase %s failed", phase)
            n, status = None, "failed"
        rows.append((phase, status, n, time.monotonic() - start))
        failed = status == "failed"
    return spark.createDataFrame(rows, "phase string, status string, findings long, seconds double")
