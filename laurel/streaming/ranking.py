"""Keeping the published ranking current while grade rows stream in.

The stream keeps, per exact spelling of each result key, the eligible row count, the exact weighted score
sum and the credit hours ("spelling totals"). A micro-batch aggregates only its own rows, adds them to the
previous totals and writes the new totals as a version of its own; the ranking is then recomputed from the
totals, which are far smaller than the grade rows, and published whole. Readers only ever see a complete
ranking, and a replayed batch rewrites the same version, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from laurel.operators.averages import merge_spelling_totals, spelling_totals
from laurel.plans.merit import ranking_from_totals, scored_rows
from laurel.policy import DEFAULT_POLICY, RankingPolicy
from laurel.sources.publish import publish
from laurel.streaming import ledger
from laurel.streaming.ledger import stream_table


def refresh_from_batch(location: str, view: str, policy: RankingPolicy = DEFAULT_POLICY):
    """foreachBatch body: fold the batch into the spelling totals, then republish the ranking."""
    totals_dir = os.path.join(location, "totals")
    ledger_dir = os.path.join(location, "ledger")
    snapshots = os.path.join(location, "ranking")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = ledger.last_entry_before(spark, ledger_dir, batch_id)
        added = spelling_totals(scored_rows(batch, policy))
        if previous is not None:
            older = spark.read.parquet(ledger.batch_folder(totals_dir, previous["batch_id"]))
            added = merge_spelling_totals(older, added)
        version = ledger.batch_folder(totals_dir, batch_id)
        added.write.mode("overwrite").parquet(version)
        publish(ranking_from_totals(spark.read.parquet(version), policy), snapshots, view)
        ledger.record(spark, ledger_dir, batch_id, totals_batch=batch_id)

    return run


def stream_ranking_refresh(
    spark: SparkSession,
    grades_path: str,
    location: str,
    view: str = "ranking",
    policy: RankingPolicy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
):
    """Starts a stream over new grade files that republishes the ranking after every batch.

    A stream that resumes where `view` is missing, as in a new session, first publishes the ranking so far, since
    without new grades no batch runs.
    """
    totals = ledger.last_totals(spark, location)
    if totals is not None and not spark.catalog.tableExists(view):
        publish(ranking_from_totals(totals, policy), os.path.join(location, "ranking"), view)
    return (
        stream_table(spark, grades_path, files_per_batch)
        .writeStream.option("checkpointLocation", os.path.join(location, "_checkpoint"))
        .foreachBatch(refresh_from_batch(location, view, policy))
        .trigger(availableNow=True)
        .start()
    )
