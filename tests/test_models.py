"""Learned forecasts: held-out quality against the observed outcome."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from termwise.plans import models
from termwise.sources.tables import Sources


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_persistence_auc_on_held_out_term(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    src = Sources(spark, base)
    scores = models.run_persistence_model(spark, base)
    enrolled_2021_spring = src.enrollments.where(F.col("enr_term_code") == 202130).select(
        F.col("enr_pidm").alias("pidm")).distinct().withColumn("label", F.lit(1.0))
    scored = scores.join(enrolled_2021_spring, "pidm", "left").fillna({"label": 0.0})
    population = src.enrollments.where(F.col("enr_term_code") == 202110).select("enr_pidm").distinct().count()
    assert scores.count() == population
    assert scores.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.60, auc


def test_graduation_model_beats_constant_on_held_out_students(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    src = Sources(spark, base)
    examples = models.with_pace(models.graduation_examples(models.term_snapshots(src), src.term_calendar))
    held = F.abs(F.xxhash64("pidm")) % 5 == 0
    train, test = examples.where(~held), examples.where(held)
    model = models.graduation_pipeline().fit(train)
    mae = RegressionEvaluator(labelCol="terms_to_degree", metricName="mae").evaluate(model.transform(test))
    mean = train.agg(F.avg("terms_to_degree")).first()[0]
    const = test.agg(F.avg(F.abs(F.col("terms_to_degree") - mean))).first()[0]
    assert mae < const, (mae, const)


def test_graduation_forecast_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = models.run_graduation_term_model(spark, base)
    assert out.count() > 0
    assert out.where(F.col("predicted_terms") < 1).count() == 0


def test_terms_to_degree_count_the_current_term_as_one(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.01"))
    terms = [r.term for r in models.regular_terms(src.term_calendar, models.DEFAULT_CONFIG).orderBy("term").collect()]
    examples = models.graduation_examples(models.term_snapshots(src), src.term_calendar).select("t", "degree_term", "terms_to_degree").distinct().collect()
    regular = [e for e in examples if e.t in terms and e.degree_term in terms]
    assert any(e.t == e.degree_term for e in regular)
    # The same count leads from the current term to the predicted one.
    assert all(terms[terms.index(e.t) + int(e.terms_to_degree) - 1] == e.degree_term for e in regular)
