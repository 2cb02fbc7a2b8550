"""Runnable jobs: each takes a session and a folder of parquet tables and returns its result.

The folder holds `grades`, `published_ranking`, `sheet_files`, `sheet_rows`, `excluded_subjects` and
`award_pools` as `<name>.parquet`. Jobs that write (publish, load, lay out, export) write under a new folder
in the session's checkpoint folder unless given a location, and return what they wrote, read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from laurel.plans import (
    changes, corrections, difficulty, loading, lookups, merit, predict, pseudonyms, quality, reports, transcripts, upload_reports,
)
from laurel.policy import OWN_SEMESTER_POLICY, TERM_COHORT_POLICY
from laurel.schema import RANKING_COLUMNS
from laurel.session import materialize, passing_tables, scratch_path
from laurel.sources import layout, publish, store
from laurel.sources.tables import append_grades, create_tables, database_dir, read_table, table_path
from laurel.streaming import ranking as streaming_ranking
from laurel.streaming import uploads


def _grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grades")


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "published_ranking")


def _sheets(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "sheet_files"), read_table(spark, tables_dir, "sheet_rows")


# Ranking and its steps -------------------------------------------------------------------------------------

def merit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merit ranking of all grades under the college's rules."""
    return merit.merit_ranking(_grades(spark, tables_dir))


def merit_ranking_own_semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merit ranking with each semester divided by its own eligible hours."""
    return merit.merit_ranking(_grades(spark, tables_dir), OWN_SEMESTER_POLICY)


def merit_ranking_term_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merit ranking with cohorts per course, series, year and semester."""
    return merit.merit_ranking(_grades(spark, tables_dir), TERM_COHORT_POLICY)


def merit_ranking_with_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merit ranking with exclusions and award pools read from the policy tables."""
    return merit.merit_ranking(
        _grades(spark, tables_dir),
        excluded_subjects=read_table(spark, tables_dir, "excluded_subjects"),
        award_pools=read_table(spark, tables_dir, "award_pools"),
    )


def award_budget_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scholarship percentage a fresh ranking grants per course and term."""
    return merit.award_budget_by_term(_grades(spark, tables_dir))


def eligible_grade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade rows that count toward the merit average, each with the score it contributes."""
    return merit.eligible_grade_rows(_grades(spark, tables_dir))


def enrolment_denominators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrolment's eligible hours per semester and the denominator its merit average divides by."""
    return merit.enrolment_denominators(_grades(spark, tables_dir))


def subject_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each eligible row adds to its merit average: credit_hours x score / enrolment denominator."""
    return merit.subject_contributions(_grades(spark, tables_dir))


def student_term_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term averages and access scores without ranking; `lifted` marks scores raised to the access target."""
    return merit.student_term_averages(_grades(spark, tables_dir))


def cohort_tie_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cohort and awarded rank: members, their average, each member's share and the total granted."""
    return merit.cohort_tie_groups(_grades(spark, tables_dir))


def mixed_denominator_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semester-2 results divided by their enrolment's semester-1 hours instead of their own."""
    return merit.mixed_denominator_terms(_grades(spark, tables_dir))


def zero_hour_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments whose denominator is zero; the ranking fails on these, so they are found beforehand."""
    return merit.zero_hour_enrolments(_grades(spark, tables_dir))


def unranked_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student terms present in grades that get no ranking row because none of their rows is eligible."""
    return merit.unranked_students(_grades(spark, tables_dir))


def null_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible rows whose term score is missing; they count as zero in the merit average."""
    return merit.null_score_rows(_grades(spark, tables_dir))


def award_cutoffs_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and series: which average reached each awarded rank in a fresh ranking."""
    return merit.award_cutoffs_by_cohort(_grades(spark, tables_dir))


def award_changes_own_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results whose scholarship would change if each semester were divided by its own credit hours."""
    totals = materialize(merit.spelling_totals(merit.scored_rows(_grades(spark, tables_dir))), "spelling-totals")
    return changes.award_changes(merit.ranking_from_totals(totals), merit.ranking_from_totals(totals, OWN_SEMESTER_POLICY))


def awards_lost_to_later_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scholarships won at the end of a term that results of later terms take away."""
    return changes.awards_lost_to_later_terms(_grades(spark, tables_dir))


def student_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student's subjects in order of term, the credit hours earned and the subjects still to pass."""
    return transcripts.student_transcripts(_grades(spark, tables_dir))


# Grade data checks and catalogs ------------------------------------------------------------------------------

def duplicate_grade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of grade rows equal in all 20 columns but row_id (nulls equal), with two or more rows."""
    return quality.duplicate_grade_rows(_grades(spark, tables_dir))


def name_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student ids written with two or more names, compared ignoring case and trailing spaces."""
    return quality.name_spelling_conflicts(_grades(spark, tables_dir))


def class_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments whose class code occurs in two or more exact spellings differing in case or trailing spaces."""
    return quality.class_code_variants(_grades(spark, tables_dir))


def grade_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: rows, repeated rows, blank students, zero hours, unknown semesters, null and odd scores."""
    return quality.grade_quality_report(_grades(spark, tables_dir))


def course_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses of grades: prevailing name, number of exact spellings, rows and distinct students."""
    return quality.course_catalog(_grades(spark, tables_dir))


def subject_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects of grades: prevailing name and credit hours, rows, and the number of courses teaching it."""
    return quality.subject_catalog(_grades(spark, tables_dir))


def approx_distinct_students_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct students per course (HyperLogLog++), within a few `relative_error` of the count."""
    return quality.approx_distinct_students_by_course(_grades(spark, tables_dir))


# Reports on the published ranking ---------------------------------------------------------------------------

def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, without student identity, ordered by course and then series (not by rank)."""
    return reports.ranking_report(_published(spark, tables_dir))


def course_ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of course 189, the course whose ranking shows shared scholarships."""
    return reports.course_ranking_report(_published(spark, tables_dir), 189)


def award_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of scholarships granted: rows with an award."""
    return reports.award_count(_published(spark, tables_dir))


def access_pass_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose access score grants the learning platform (at least the threshold)."""
    return reports.access_pass_count(_published(spark, tables_dir))


def access_fail_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose access score is below the threshold; rows without a score are in neither count."""
    return reports.access_fail_count(_published(spark, tables_dir))


def scholarship_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who receives a scholarship and how much, ordered by course, series, rank and student."""
    return reports.scholarship_list(_published(spark, tables_dir))


def award_totals_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and series: awarded rows, total percentage granted, and how many awarded ranks are shared."""
    return reports.award_totals_by_cohort(_published(spark, tables_dir))


def course_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: ranked rows, passes, failures, rows without a score, and the pass rate."""
    return reports.course_access_summary(_published(spark, tables_dir))


def multi_award_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students holding scholarships on two or more rows, across terms, names or courses."""
    return reports.multi_award_students(_published(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and series: rows, distinct students, distinct classes (ignoring case) and deepest rank."""
    return reports.cohort_sizes(_published(spark, tables_dir))


def student_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, every ranking row in term order, and the number of awards held."""
    return reports.student_rank_history(_published(spark, tables_dir))


def approx_average_quantiles_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of merit averages per course and series, each within n / accuracy ranks of the exact one."""
    return reports.approx_average_quantiles_by_cohort(_published(spark, tables_dir))


def enrolment_rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's best rank per course and term in the published ranking, and its change since their
    previous ranked term."""
    return reports.enrolment_rank_trend(_published(spark, tables_dir))


def ranking_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that break a ranking rule: rank_ok, award_ok and access_ok say which."""
    return reports.ranking_integrity_check(_published(spark, tables_dir))


def ranking_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the ranking computed from grades now and the published one."""
    return changes.ranking_changes(merit.merit_ranking(_grades(spark, tables_dir)), _published(spark, tables_dir))


def access_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose platform access a fresh ranking would grant or withdraw."""
    return changes.access_changes(merit.merit_ranking(_grades(spark, tables_dir)), _published(spark, tables_dir))


# Lookups -------------------------------------------------------------------------------------------------

def scan_grade_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking-relevant columns of grades; only these are read from storage."""
    return lookups.scan_grade_columns(_grades(spark, tables_dir))


def _first_grade_row(spark: SparkSession, tables_dir: str):
    """The grade row with the smallest row_id, whose student and class serve as lookup examples."""
    grades = _grades(spark, tables_dir)
    return grades.orderBy("row_id").select("student_id", "class_code").first()


def grades_by_student(spark: SparkSession, tables_dir: str, student_id: int | None = None) -> DataFrame:
    """Grade rows of one student (by default the student on the first stored grade row)."""
    if student_id is None:
        student_id = _first_grade_row(spark, tables_dir)["student_id"]
    return lookups.grades_by_student(_grades(spark, tables_dir), student_id)


def grade_history_by_student(spark: SparkSession, tables_dir: str, student_id: int | None = None) -> DataFrame:
    """One student's grade rows with term score, whether each counted and what it added (by default the
    student on the first stored grade row)."""
    if student_id is None:
        student_id = _first_grade_row(spark, tables_dir)["student_id"]
    return merit.grade_history_by_student(_grades(spark, tables_dir), student_id)


def grades_by_course(spark: SparkSession, tables_dir: str, course_id: int = 189) -> DataFrame:
    """Grade rows of one course (by default 189)."""
    return lookups.grades_by_course(_grades(spark, tables_dir), course_id)


def grades_by_subject(spark: SparkSession, tables_dir: str, subject_id: int = 441) -> DataFrame:
    """Grade rows of one subject (by default 441)."""
    return lookups.grades_by_subject(_grades(spark, tables_dir), subject_id)


def grades_by_class(spark: SparkSession, tables_dir: str, class_code: str | None = None) -> DataFrame:
    """Grade rows of one class (by default the class on the first stored grade row), any case or padding."""
    if class_code is None:
        class_code = _first_grade_row(spark, tables_dir)["class_code"]
    return lookups.grades_by_class(_grades(spark, tables_dir), class_code)


def ranking_by_student(spark: SparkSession, tables_dir: str, student_id: int | None = None) -> DataFrame:
    """Published rows of one student (by default the student on the first stored grade row)."""
    if student_id is None:
        student_id = _first_grade_row(spark, tables_dir)["student_id"]
    return lookups.ranking_by_student(_published(spark, tables_dir), student_id)


def ranking_by_course(spark: SparkSession, tables_dir: str, course_id: int = 189) -> DataFrame:
    """Published rows of one course."""
    return lookups.ranking_by_course(_published(spark, tables_dir), course_id)


def ranking_by_class(spark: SparkSession, tables_dir: str, class_code: str | None = None) -> DataFrame:
    """Published rows of one class (by default the class on the first stored grade row)."""
    if class_code is None:
        class_code = _first_grade_row(spark, tables_dir)["class_code"]
    return lookups.ranking_by_class(_published(spark, tables_dir), class_code)


# Loading -------------------------------------------------------------------------------------------------

def validate_grade_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: whether it can be loaded and which headers, numbers or texts break the rules."""
    return loading.validate_grade_sheets(*_sheets(spark, tables_dir))


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names uploaded two or more times, their uploads in time order, and whether all carry the same rows."""
    return loading.duplicate_uploads(*_sheets(spark, tables_dir))


def rejected_upload_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault that gets a workbook rejected, with its header, row and cell, for the tutor to correct."""
    return upload_reports.rejected_upload_errors(*_sheets(spark, tables_dir))


def upload_lateness_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and course: how many days after the end of term the workbooks arrived, median and worst."""
    return upload_reports.upload_lateness_by_term(*_sheets(spark, tables_dir), read_table(spark, tables_dir, "term_calendar"))


def recover_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows uploaded without a student_id, with the one that stands beside the same name in the same workbook."""
    return upload_reports.recover_student_ids(*_sheets(spark, tables_dir))


def students_held_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose marks for a term arrived only in rejected workbooks, with the workbook to correct."""
    return upload_reports.students_held_up(*_sheets(spark, tables_dir), _grades(spark, tables_dir))


def grade_correction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored mark or number of credit hours that `merge_grade_corrections` would change; nothing is stored."""
    return corrections.correction_preview(_grades(spark, tables_dir), *_sheets(spark, tables_dir))


def _load(spark: SparkSession, tables_dir: str, target: str, **options) -> None:
    """Loads new uploads into the grades store at `target`, which begins with the stored grades."""
    with passing_tables(spark):
        uploads.load_new_uploads(*_sheets(spark, tables_dir), table_path(tables_dir, "grades"), target, **options)


def load_grade_sheets(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Appends the rows of uploads that the grades store at `target` (by default a new folder) has no record of, and
    returns all rows loaded there. Rejected workbooks are recorded there with a reason."""
    target = target or scratch_path(spark, "grade-loads")
    _load(spark, tables_dir, target)
    return store.loaded_rows(spark, target).select(*loading.LOADED_COLUMNS)


def load_grade_sheets_lenient(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """As load_grade_sheets, with unreadable numbers loaded as defaults instead of rejecting the workbook."""
    target = target or scratch_path(spark, "grade-loads")
    _load(spark, tables_dir, target, strict_numbers=False)
    return store.loaded_rows(spark, target).select(*loading.LOADED_COLUMNS)


def load_latest_sheet_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """As load_grade_sheets, with rows of the latest accepted upload of each file name only: they replace those of
    earlier uploads in the grades store. A rejected upload replaces nothing."""
    target = target or scratch_path(spark, "latest-versions")
    _load(spark, tables_dir, target, merge=corrections.replace_earlier_versions)
    return store.loaded_rows(spark, target).select(*loading.LOADED_COLUMNS)


def merge_grade_corrections(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merges new uploads into the grades store at `target` and returns its grades: a subject result that an upload
    corrects is replaced instead of counted twice."""
    target = target or scratch_path(spark, "corrections")
    _load(spark, tables_dir, target, merge=corrections.replace_corrected_results)
    return store.stored_grades(spark, target)


def remove_repeated_loads(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrites the grades store at `target` without rows that were loaded more than once and returns its grades."""
    target = target or scratch_path(spark, "without-repeats")
    with passing_tables(spark):
        store.rewrite(spark, target, table_path(tables_dir, "grades"), corrections.without_repeats)
    return store.stored_grades(spark, target)


# Stored tables -------------------------------------------------------------------------------------------

def refresh_ranking(spark: SparkSession, tables_dir: str, location: str | None = None,
                    view: str = "ranking") -> DataFrame:
    """Recomputes the ranking from grades and publishes it whole as `view`; returns the published table."""
    location = location or scratch_path(spark, "ranking")
    with passing_tables(spark):
        published = publish.publish_ranking(merit.merit_ranking(_grades(spark, tables_dir)), location, view)
    return published.select("row_id", *RANKING_COLUMNS)


def load_and_rank(spark: SparkSession, tables_dir: str, location: str | None = None,
                  view: str = "ranking") -> DataFrame:
    """Appends accepted uploads to the grades table, then republishes the ranking over all of it."""
    location = location or scratch_path(spark, "load-and-rank")
    target = os.path.join(location, "grade_loads")
    _load(spark, tables_dir, target)
    with passing_tables(spark):
        published = publish.publish_ranking(merit.merit_ranking(store.stored_grades(spark, target)), location, view)
    return published.select(*RANKING_COLUMNS)


def write_lookup_layout(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rewrites grades in the lookup layout and returns the new table read back."""
    grades = _grades(spark, tables_dir)
    path = location or scratch_path(spark, "grades-layout")
    layout.write_clustered(grades, path)
    return layout.read_clustered(spark, path, grades.columns)


def pseudonymised_grades(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Writes a copy of grades with stand-ins for students to a new folder and returns it; its ranking is the same."""
    location = location or scratch_path(spark, "pseudonymised-grades")
    with passing_tables(spark):
        pseudonyms.pseudonymised_grades(_grades(spark, tables_dir)).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def resume_grade_load(spark: SparkSession, tables_dir: str, location: str | None = None,
                      uploads_per_commit: int = 100_000) -> DataFrame:
    """Finishes an interrupted load at `location` after its last commit, with uploads that came since, and returns all
    rows loaded there."""
    location = location or scratch_path(spark, "resumable-load")
    _load(spark, tables_dir, location, uploads_per_commit=uploads_per_commit)
    return store.loaded_rows(spark, location).select(*loading.LOADED_COLUMNS)


def rebuild_from_workbooks(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Sets up the catalog database `database` (by default a new one), loads every accepted workbook into it, publishes
    the ranking there and returns it.

    Whatever stood there before is replaced, so a run that was interrupted is simply repeated. The verdict on every
    upload is published as `uploads`. If the ranking fails, the loaded grades stay and the ranking is empty.
    """
    database = database or f"college_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database)
    home = database_dir(spark, database)
    sheet_files, sheet_rows = _sheets(spark, tables_dir)
    with passing_tables(spark):
        assessed = publish.publish(loading.assessed_uploads(sheet_files, sheet_rows), os.path.join(home, "uploads"), f"{database}.uploads")
        rows = loading.number_rows(sheet_rows, assessed.filter("accepted"), 1, checked=True)
        grades = f"{database}.grades"
        append_grades(rows.select(*spark.table(grades).columns), grades)
        ranking = merit.merit_ranking(spark.table(grades))
        published = publish.publish_ranking(ranking, os.path.join(home, "ranking_snapshots"), f"{database}.ranking")
    return published.select("row_id", *RANKING_COLUMNS)


# Streams -------------------------------------------------------------------------------------------------

def upload_volume_by_day(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Streams the uploads through the per-day, per-course counter and returns the final counts."""
    location = location or scratch_path(spark, "upload-volume")
    view = f"upload_volume_{uuid.uuid4().hex[:12]}"
    query = uploads.stream_upload_volume(
        spark, table_path(tables_dir, "sheet_files"), table_path(tables_dir, "sheet_rows"), location,
        view=view,
    )
    query.awaitTermination()
    return spark.table(view)


def stream_load_grade_sheets(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Streams the uploads into the grades store at `location`, which begins with the stored grades, and returns every
    row loaded there."""
    location = location or scratch_path(spark, "stream-load")
    query = uploads.stream_load_grade_sheets(
        spark, *(table_path(tables_dir, name) for name in ("sheet_files", "sheet_rows")), location, table_path(tables_dir, "grades")
    )
    query.awaitTermination()
    return store.loaded_rows(spark, location).select(*loading.LOADED_COLUMNS)


def stream_ranking_refresh(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Streams grades through the incremental ranking refresh and returns the last published ranking."""
    location = location or scratch_path(spark, "stream-ranking")
    view = f"streamed_ranking_{uuid.uuid4().hex[:12]}"
    query = streaming_ranking.stream_ranking_refresh(spark, table_path(tables_dir, "grades"), location, view=view)
    query.awaitTermination()
    return spark.table(view).select(*RANKING_COLUMNS)


# Learned checks ------------------------------------------------------------------------------------------

def subject_difficulty(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """How strictly each subject is marked, allowing for the strength of its students; stored in a new folder."""
    location = location or scratch_path(spark, "subject-difficulty")
    with passing_tables(spark):
        difficulty.subject_difficulty(_grades(spark, tables_dir)).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def predict_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grade row with the outcome its marks imply, flagging recorded outcomes that disagree."""
    return predict.predict_outcome(_grades(spark, tables_dir))


def predict_final_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grade row with a final average forecast from first-half marks and an at-risk flag."""
    return predict.predict_final_average(_grades(spark, tables_dir))

