"""A stored layout of grades that makes lookups read little data.

Files are grouped by course (one folder per course, so a course lookup lists only its folder) and sorted within each
file by subject, class and student. A subject then lies in consecutive pages. A class takes a page or two in each of its
few subjects, as classes stay small however many there are; by class first, every page would hold all subjects. Min/max
statistics of small pages show the reader which ones to take. Bloom filters let lookups by student, whose numbers say
nothing about their class, skip all row groups without the student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOOM_COLUMNS = ("student_id", "class_code")
PAGE_ROWS = 2000  # the least that a lookup reads of a column


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str = "course_id",
    sort_by: tuple[str, ...] = ("subject_id", "class_code", "student_id"),
    bloom_columns: tuple[str, ...] = BLOOM_COLUMNS,
    files_per_partition_key: int | None = None,
) -> None:
    """Writes `df` to `path` partitioned by `partition_by`, sorted within files, with Bloom filters.

    Rows are range-partitioned on (partition column, sort columns) so a large course spreads over several
    tasks and files while each file stays sorted.
    """
    writer_input = df.repartitionByRange(files_per_partition_key or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_by, *sort_by
    ).sortWithinPartitions(partition_by, *sort_by)
    writer = writer_input.write.mode("errorifexists").partitionBy(partition_by).option(
        "parquet.page.row.count.limit", str(PAGE_ROWS))
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def read_clustered(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a clustered table back with the original column order."""
    return spark.read.parquet(path).select(*columns)
