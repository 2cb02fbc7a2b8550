"""Publishing the ranking so that readers always see one whole ranking.

Each refresh writes a complete new snapshot and only then repoints the ranking view at it. A failed
computation or write leaves the view on the previous snapshot, readable and unchanged; the cause of the
failure propagates to the caller as it was raised.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame

from laurel.operators.row_ids import assign_row_ids
from laurel.schema import RANKING_SCHEMA


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def new_snapshot_path(location: str) -> str:
    return os.path.join(location, "snapshots", f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex}")


def publish(df: DataFrame, location: str, view: str) -> DataFrame:
    """Writes `df` as a new snapshot under `location`, then points the catalog view `view` at it.

    Returns the written snapshot itself, so a caller sees its own result even if another refresh repoints
    the view right afterwards.
    """
    spark = df.sparkSession
    snapshot = new_snapshot_path(location)
    df.write.mode("errorifexists").parquet(snapshot)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS SELECT * FROM parquet.`{snapshot}`")
    return spark.read.parquet(snapshot)


def publish_ranking(ranking: DataFrame, location: str, view: str = "ranking") -> DataFrame:
    """Numbers the ranking's rows 1..n (in no particular order) and publishes it as the new `view` snapshot."""
    numbered = assign_row_ids(ranking, None)
    return publish(numbered.select(*RANKING_SCHEMA.fieldNames()), location, view)
