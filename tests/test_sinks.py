"""Stored tables: safe publishing, schema change, lookup layout, database delivery, row ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import golden_grades, grade_rows
from laurel.plans import merit
from laurel.schema import RANKING_COLUMNS, RANKING_SCHEMA
from laurel.sources import layout, publish
from laurel.sources.tables import add_column, create_tables


def test_refresh_replaces_whole_and_failure_keeps_previous(spark, scratch):
    view = "ranking_refresh_test"
    first = publish.publish_ranking(merit.merit_ranking(golden_grades(spark)), scratch, view)
    before = sorted(map(tuple, first.collect()))
    assert sorted(r.row_id for r in first.collect()) == list(range(1, 19))
    bad = grade_rows(spark, [{"student_id": 1, "semester": 1, "credit_hours": 0, "average_1": 50.0}])
    with pytest.raises(Exception, match="zero credit-hour denominator"):
        publish.publish_ranking(merit.merit_ranking(bad), scratch, view)
    assert sorted(map(tuple, spark.table(view).collect())) == before
    again = publish.publish_ranking(merit.merit_ranking(golden_grades(spark)), scratch, view)
    assert sorted(map(tuple, again.select(RANKING_COLUMNS).collect())) == sorted(
        map(tuple, first.select(RANKING_COLUMNS).collect())
    )


def test_add_column_keeps_rows_and_refuses_twice(spark, scratch):
    table = "old_ranking_layout_test"
    rows = merit.merit_ranking(golden_grades(spark)).drop("course_id")
    rows.write.format("parquet").option("path", f"{scratch}/old").saveAsTable(table)
    evolved = add_column(spark, table, "course_id", "int")
    assert evolved.columns[-1] == "course_id"
    assert evolved.count() == 18 and evolved.filter("course_id is not null").count() == 0
    with pytest.raises(Exception):
        add_column(spark, table, "course_id", "int")
    assert spark.table(table).count() == 18


def test_lookup_layout_keeps_rows_and_prunes_courses(spark, scratch):
    from conftest import data_dir
    from laurel.sources.tables import read_table

    grades = read_table(spark, data_dir("sf0.001"), "grades")
    layout.write_clustered(grades, f"{scratch}/layout")
    stored = layout.read_clustered(spark, f"{scratch}/layout", grades.columns)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, grades.collect()))
    lookup = stored.filter("course_id = 189")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(course_id" in plan
    assert sorted(map(tuple, lookup.collect())) == sorted(map(tuple, grades.filter("course_id = 189").collect()))


def test_lookups_skip_most_of_a_large_course(spark, scratch):
    # 2500 classes of 40 students, each class with 10 of the course's 40 subjects
    class_number, place = (F.col("id") / 400).cast("int"), F.col("id") % 400
    rows = spark.range(1_000_000).select(
        F.col("id").alias("row_id"), F.lit(189).alias("course_id"), F.format_string("1D%05d", class_number).alias("class_code"),
        F.hash(class_number * 40 + place % 40).alias("student_id"),
        ((place / 40).cast("int") + 10 * (class_number % 4)).alias("subject_id"),
    )
    layout.write_clustered(rows.orderBy(F.hash("row_id")), f"{scratch}/layout")
    stored = layout.read_clustered(spark, f"{scratch}/layout", rows.columns)
    wanted = rows.filter("row_id = 623456").first()
    # A student's subjects lie in about three of eight files.
    for column, share in [("subject_id", 0.05), ("class_code", 0.1), ("student_id", 0.5)]:
        lookup = stored.filter(F.col(column) == wanted[column])
        found = sorted(map(tuple, lookup.collect()))
        assert found == sorted(map(tuple, rows.filter(F.col(column) == wanted[column]).collect()))
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert len(found) <= scan.metrics().apply("numOutputRows").value() < share * 1_000_000, column


def test_create_tables_and_append_to_catalog_grades(spark, scratch):
    from laurel.sources.tables import append_grades, create_tables

    create_tables(spark, "laurel_test_db", location=f"{scratch}/db")
    grades = grade_rows(spark, [{"student_id": 1}, {"student_id": 1}])
    append_grades(grades, "laurel_test_db.grades")
    append_grades(grades, "laurel_test_db.grades")
    assert spark.table("laurel_test_db.grades").count() == 4
    create_tables(spark, "laurel_test_db", location=f"{scratch}/db")
    assert spark.table("laurel_test_db.grades").count() == 0
    assert spark.table("laurel_test_db.ranking").columns[-1] == "course_id"


def test_class_lookup_matches_every_spelling_and_pushes_a_range(spark):
    from laurel.plans import lookups

    rows = [{"class_code": c} for c in ["1DKA", "1dka ", "1Dka", "1DKB", "1DK", " 1DKA", "1DKA  ", "2DKA"]]
    grades = grade_rows(spark, rows)
    found = sorted(r.class_code for r in lookups.grades_by_class(grades, "1dKa ").collect())
    assert found == ["1DKA", "1DKA  ", "1Dka", "1dka "]
    assert lookups.class_code_bounds("Ção") is None


def test_scan_table_reads_only_the_chosen_columns(spark, scratch):
    from laurel.sources.tables import scan_table

    grade_rows(spark, [{"student_id": 1}]).write.parquet(f"{scratch}/g.parquet")
    scanned = scan_table(spark, f"{scratch}/g.parquet", ["row_id", "student_id"])
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,student_id:int>" in plan
    assert scanned.collect()[0].student_id == 1


def test_command_line_lists_and_runs_jobs(spark, scratch, capsys):
    from conftest import data_dir
    from laurel.__main__ import job_names, main

    names = job_names()
    assert "merit_ranking" in names and "grades_by_course" in names and len(names) >= 55
    main(["run", "award_count", data_dir("sf0.001"), "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").first().award_count >= 0


def test_rankings_are_published_into_a_new_database(spark, scratch):
    create_tables(spark, "college_setup", scratch)
    assert spark.table("college_setup.ranking").count() == 0
    for rows in (1, 2):
        ranking = spark.range(rows).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RANKING_SCHEMA if f.name != "row_id"])
        publish.publish_ranking(ranking, scratch, "college_setup.ranking")
        assert spark.table("college_setup.ranking").count() == rows
    spark.sql("DROP DATABASE college_setup CASCADE")


def test_a_refresh_leaves_its_snapshot_only(spark, scratch):
    import os

    from conftest import data_dir
    from laurel import jobs
    from laurel.session import checkpoint_dir

    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    ranking = jobs.refresh_ranking(spark, data_dir("sf0.001"), scratch, "ranking_without_leftovers")
    assert ranking.count() > 0 and set(os.listdir(folder)) == before
