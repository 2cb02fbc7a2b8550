"""Learned checks on subject rows: the outcome their marks imply, and an early final-average forecast.

Both train Spark ML models on grades (distributed, no data leaves the executors except model parameters),
hold out a deterministic share of rows by a hash of row_id for evaluation, and score every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_COLUMNS = ["nac_1", "ps_1", "average_1", "nac_2", "ps_2", "average_2", "partial_average", "exam_score",
                "final_average"]
FIRST_HALF_COLUMNS = ["nac_1", "ps_1", "average_1"]

# Final average under which a subject is at risk of failing.
RISK_THRESHOLD = 60.0


def held_out(percent: int = 20) -> F.Column:
    """True for a fixed `percent` of rows, chosen by a hash of row_id (the same rows on every run)."""
    return F.pmod(F.xxhash64("row_id"), F.lit(100)) < percent


def outcome_label(c: str = "outcome") -> F.Column:
    """Outcome text normalised for learning: case and surrounding spaces ignored; '' means unknown."""
    return F.upper(F.trim(F.col(c)))


def _filled(columns: list[str]) -> list[F.Column]:
    return [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns]


def predict_outcome(grades: DataFrame, max_depth: int = 8) -> DataFrame:
    """Learns outcome from the component marks and returns every row with the outcome they imply.

    Columns: row_id, student_id, course_id, subject_id, outcome (as stored), predicted_outcome and
    disagrees (a known outcome differing from the prediction). Rows with an empty outcome are scored but
    not learned from.
    """
    rows = grades.select("row_id", "student_id", "course_id", "subject_id", "outcome", *_filled(MARK_COLUMNS))
    rows = rows.withColumn("label_text", outcome_label())
    known = rows.filter(F.col("label_text") != "")
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=MARK_COLUMNS, outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=max_depth, seed=7)
    model = Pipeline(stages=[indexer, assembler, tree]).fit(known.filter(~held_out()))
    labels = model.stages[0].labelsArray[0]
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_outcome", labels=list(labels))
    return to_text.transform(model.transform(rows)).select(
        "row_id", "student_id", "course_id", "subject_id", "outcome", "predicted_outcome",
        ((F.col("label_text") != "") & (F.col("predicted_outcome") != F.col("label_text"))).alias("disagrees"),
    )


def outcome_accuracy(scored: DataFrame) -> float:
    """The share of the held-out rows with a known outcome whose outcome `predict_outcome` got right."""
    return scored.filter(held_out() & (outcome_label() != "")).agg(F.avg((~F.col("disagrees")).cast("double"))).first()[0] or 0.0


def predict_final_average(grades: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Forecasts the final_average of every row from its first-half marks.

    Columns: row_id, student_id, course_id, year, semester, subject_id, final_average,
    predicted_final_average and at_risk (forecast below `threshold`).
    """
    rows = grades.select(
        "row_id", "student_id", "course_id", "year", "semester", "subject_id", "final_average",
        *_filled(FIRST_HALF_COLUMNS),
    )
    assembler = VectorAssembler(inputCols=FIRST_HALF_COLUMNS, outputCol="features")
    train = assembler.transform(rows.filter(~held_out() & F.col("final_average").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="final_average", regParam=0.01).fit(train)
    scored = model.transform(assembler.transform(rows)).withColumnRenamed("prediction", "predicted_final_average")
    return scored.select(
        "row_id", "student_id", "course_id", "year", "semester", "subject_id", "final_average",
        "predicted_final_average", (F.col("predicted_final_average") < threshold).alias("at_risk"),
    )


def forecast_error(scored: DataFrame) -> float:
    """The mean absolute error of `predict_final_average` on the held-out rows."""
    error = F.abs(F.col("predicted_final_average") - F.col("final_average"))
    return scored.filter(held_out()).agg(F.avg(error)).first()[0] or 0.0
