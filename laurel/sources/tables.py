"""Reading the stored tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "grades", "published_ranking", "sheet_files", "sheet_rows", "excluded_subjects", "award_pools", "term_calendar",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table from a folder of parquet tables (`<tables_dir>/<name>.parquet`)."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of a catalog table or a parquet path; only those columns are read."""
    df = spark.read.parquet(table) if os.sep in table or table.endswith(".parquet") else spark.table(table)
    return df.select(*columns) if columns else df


def append_rows(df: DataFrame, path: str) -> None:
    """Appends every row to the parquet table at `path`, without deduplication, in one job commit."""
    df.write.mode("append").parquet(path)


def append_grades(df: DataFrame, table: str) -> None:
    """Appends rows to a grades table given as a catalog name or a parquet folder, in one commit."""
    if os.sep in table or table.startswith("file:"):
        append_rows(df, table)
    else:
        df.write.mode("append").insertInto(table)


def database_dir(spark: SparkSession, database: str) -> str:
    """The folder of a catalog database."""
    return spark.catalog.getDatabase(database).locationUri


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the database if absent, and (re)creates an empty `grades` table and an empty published `ranking` in it.

    Works from any state of the database, also one that an interrupted run left. The grades lie in a new folder, and the
    ranking is a view over its last snapshot from the start, so that later rankings can be published to it.
    """
    from laurel.schema import GRADES_SCHEMA, RANKING_SCHEMA
    from laurel.sources.publish import publish

    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for full in (f"{database}.grades", f"{database}.ranking"):
        if spark.catalog.tableExists(full):
            kind = "VIEW" if spark.catalog.getTable(full).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {full}")
    home = database_dir(spark, database)
    folder = os.path.join(home, f"grades-{uuid.uuid4().hex}")
    spark.catalog.createTable(f"{database}.grades", path=folder, schema=GRADES_SCHEMA, source="parquet")
    publish(spark.createDataFrame([], RANKING_SCHEMA), os.path.join(home, "ranking_snapshots"), f"{database}.ranking")


def add_column(spark: SparkSession, table: str, name: str, data_type: str) -> DataFrame:
    """Adds a nullable column at the end of a stored table, keeping its rows; fails if it already exists."""
    if name.lower() in {c.lower() for c in spark.table(table).columns}:
        raise ValueError(f"column {name} already exists in {table}")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} {data_type})")
    spark.catalog.refreshTable(table)
    return spark.table(table)
