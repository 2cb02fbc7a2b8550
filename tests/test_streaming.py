"""Streams over uploads and grades: equal to the batch jobs whatever the batches, and restartable."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import golden_grades
from laurel import jobs
from laurel.plans import merit
from laurel.schema import RANKING_COLUMNS
from laurel.sources.tables import read_table, table_path
from laurel.streaming import ranking as stream_ranking
from sheets import cells, tables, upload


def split_into_files(df, folder, parts, order):
    """Writes `df` as `parts` files in `order`, one commit each, so a stream sees them one by one."""
    bucket = F.ntile(parts).over(Window.orderBy(order))
    tagged = df.withColumn("_part", bucket).cache()
    for i in range(1, parts + 1):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    tagged.unpersist()


def sorted_rows(df, columns):
    return sorted(map(tuple, df.select(columns).collect()), key=repr)


def test_upload_streams_read_tables_of_many_files(spark, scratch):
    # Made-up uploads.
    uploads = [upload(i, [cells(student_id=str(i))] * i, day=1 + i % 2) for i in (1, 2, 3)]
    for name, df in zip(("sheet_files", "sheet_rows"), tables(spark, uploads)):
        df.repartition(2).write.parquet(table_path(scratch, name))
    golden_grades(spark).write.parquet(table_path(scratch, "grades"))
    counts = jobs.upload_volume_by_day(spark, scratch).orderBy("upload_day").collect()
    assert [(r.uploads, r.grade_rows) for r in counts] == [(1, 2), (2, 4)]
    assert jobs.stream_load_grade_sheets(spark, scratch).count() == 6


def test_resumed_streams_without_new_files_return_the_results_so_far(spark, scratch):
    # Made-up uploads.
    for name, df in zip(("sheet_files", "sheet_rows"), tables(spark, [upload(1, [cells(), cells()]), upload(2, [cells()])])):
        df.write.parquet(table_path(scratch, name))
    golden_grades(spark).write.parquet(table_path(scratch, "grades"))
    for job in (jobs.upload_volume_by_day, jobs.stream_ranking_refresh):
        first, second = (job(spark, scratch, f"{scratch}/{job.__name__}") for _ in range(2))
        assert first.count() > 0
        assert sorted_rows(second, first.columns) == sorted_rows(first, first.columns)


def test_stream_ranking_refresh_equals_batch_ranking(spark, scratch):
    tables = data_dir("sf0.001")
    grades = read_table(spark, tables, "grades")
    landing = f"{scratch}/grades"
    split_into_files(grades, landing, 3, "row_id")
    query = stream_ranking.stream_ranking_refresh(spark, landing, f"{scratch}/rank", view="stream_rank_test",
                                                  files_per_batch=1)
    query.awaitTermination()
    assert os.path.isdir(f"{scratch}/rank/totals")
    assert sorted_rows(spark.table("stream_rank_test"), RANKING_COLUMNS) == sorted_rows(
        merit.merit_ranking(grades), RANKING_COLUMNS
    )


def test_stream_ranking_refresh_reads_a_table_of_many_files(spark, scratch):
    grades = golden_grades(spark)
    grades.repartition(3).write.parquet(table_path(scratch, "grades"))
    ranking = jobs.stream_ranking_refresh(spark, scratch)
    assert sorted_rows(ranking, RANKING_COLUMNS) == sorted_rows(merit.merit_ranking(grades), RANKING_COLUMNS)


def test_stream_ranking_refresh_resumes_after_a_stop(spark, scratch):
    tables = data_dir("sf0.001")
    grades = read_table(spark, tables, "grades")
    landing = f"{scratch}/grades"
    location = f"{scratch}/rank"
    first = grades.filter("row_id <= 1000")
    split_into_files(first, landing, 2, "row_id")
    stream_ranking.stream_ranking_refresh(spark, landing, location, view="resume_rank_test",
                                          files_per_batch=1).awaitTermination()
    assert sorted_rows(spark.table("resume_rank_test"), RANKING_COLUMNS) == sorted_rows(
        merit.merit_ranking(first), RANKING_COLUMNS
    )
    split_into_files(grades.filter("row_id > 1000"), landing, 2, "row_id")
    stream_ranking.stream_ranking_refresh(spark, landing, location, view="resume_rank_test",
                                          files_per_batch=1).awaitTermination()
    assert sorted_rows(spark.table("resume_rank_test"), RANKING_COLUMNS) == sorted_rows(
        merit.merit_ranking(grades), RANKING_COLUMNS
    )
