"""Learned checks: held-out quality against simple baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from laurel.plans import predict
from laurel.sources.tables import read_table


def test_outcome_model_beats_the_majority_class(spark):
    grades = read_table(spark, data_dir("sf0.01"), "grades")
    scored = predict.predict_outcome(grades)
    labels = grades.select(predict.outcome_label().alias("y")).filter("y != ''")
    majority = labels.groupBy("y").count().agg(F.max("count")).first()[0] / labels.count()
    assert predict.outcome_accuracy(scored) > majority
    assert scored.count() == grades.count()
    assert scored.filter("disagrees and (outcome is null or trim(outcome) = '')").count() == 0


def test_final_average_forecast_beats_the_mean(spark):
    grades = read_table(spark, data_dir("sf0.01"), "grades")
    scored = predict.predict_final_average(grades)
    test = grades.filter(predict.held_out() & F.col("final_average").isNotNull())
    mean = grades.filter(~predict.held_out()).agg(F.avg("final_average")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("final_average") - F.lit(mean)))).first()[0]
    assert predict.forecast_error(scored) < baseline
    assert scored.count() == grades.count()
