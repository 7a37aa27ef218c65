"""Learned forecasts on Spark ML: who enrolls in the next regular term, and
when a student is likely to graduate.

Features are per (student, regular term) snapshots computed with grouped
aggregates and per-student windows over distinct (student, term) rows; only
data dated at or before the snapshot term enters a snapshot. They are computed
once and stored, as a fit passes over them many times. Training and scoring run
in the JVM (Spark ML), never row by row in Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators.relational import bounded_broadcast
from ..sources.sinks import checkpointed
from ..sources.tables import Sources
from .outcomes import first_degree_terms, regular_term_codes, regular_terms

FEATURES = ("terms_so_far", "regular_gap", "hours_billed", "cum_credits", "term_gpa", "active_regs",
            "dropped_regs", "is_new", "is_graduate_level", "is_cohort", "has_degree")


def term_snapshots(src: Sources, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per student enrolled in a regular term t, with features from
    data of terms <= t and the next regular term ``next_term``."""
    calendar = src.term_calendar
    codes = regular_term_codes(calendar, cfg)
    steps = bounded_broadcast(regular_terms(calendar, cfg).withColumnRenamed("term", "t"))
    enr = src.enrollments.where(F.col("enr_pidm").isNotNull() & F.col("enr_term_code").isNotNull())
    per_term = enr.distinct().groupBy(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("t")).agg(
        F.coalesce(F.sum("enr_hours_bill"), F.lit(0)).cast("double").alias("hours_billed"),
        F.max((F.col("enr_category_code") == cfg.new_category).cast("int")).alias("is_new"),
        F.max(F.col("enr_level_code").isin(cfg.graduate_level, cfg.masters_level).cast("int"))
        .alias("is_graduate_level"),
        F.max((F.col("enr_partnership_type") == cfg.cohort_partnership).cast("int")).alias("is_cohort"))
    w = Window.partitionBy("pidm").orderBy("t")
    ordinal = F.size(F.filter(F.array(*[F.lit(c) for c in codes]), lambda c: c <= F.col("t")))
    per_term = (per_term.withColumn("terms_so_far", F.row_number().over(w).cast("double"))
                .withColumn("__ord", ordinal)
                .withColumn("regular_gap", (F.col("__ord") - F.lag("__ord").over(w)).cast("double")))
    # Cumulative credits of the latest term-GPA row at or before t (as-of by window).
    gpa = src.gpa_terms.groupBy(F.col("tgpa_pidm").alias("pidm"), F.col("tgpa_term_code").alias("t")).agg(
        F.max("tgpa_cumulative_hrs_earned").cast("double").alias("__cum"),
        F.avg("tgpa_term_gpa").cast("double").alias("term_gpa"))
    events = (per_term.select("pidm", "t").withColumn("__cum", F.lit(None).cast("double"))
              .unionByName(gpa.select("pidm", "t", "__cum")))
    upto = Window.partitionBy("pidm").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    cum = (events.withColumn("cum_credits", F.max("__cum").over(upto))
           .groupBy("pidm", "t").agg(F.max("cum_credits").alias("cum_credits")))
    regs = src.registrations.groupBy(F.col("reg_pidm").alias("pidm"), F.col("reg_term_code").alias("t")).agg(
        F.sum(F.col("reg_crse_status_code").isin("RE", "RW").cast("double")).alias("active_regs"),
        F.sum(F.col("reg_crse_status_code").isin("DD", "WD").cast("double")).alias("dropped_regs"))
    snap = (per_term.join(steps, "t").join(cum, ["pidm", "t"], "left").join(gpa.select("pidm", "t", "term_gpa"),
                                                                          ["pidm", "t"], "left")
            .join(regs, ["pidm", "t"], "left").join(first_degree_terms(src.degrees_awarded), "pidm", "left"))
    snap = snap.withColumn("has_degree", F.coalesce((F.col("degree_term") <= F.col("t")).cast("int"), F.lit(0)))
    for c in FEATURES:
        snap = snap.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return snap.select("pidm", "t", "next_term", "degree_term", *FEATURES)


def with_next_term_label(snap: DataFrame, enrollments: DataFrame) -> DataFrame:
    enrolled = enrollments.select(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("next_term")).distinct()
    return (snap.join(enrolled.withColumn("label", F.lit(1.0)), ["pidm", "next_term"], "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))


def persistence_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def persistence_scores(src: Sources, train_until: int = 202090, score_term: int = 202110,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Probability that each student enrolled in ``score_term`` enrolls in the
    next regular term, from a model trained on terms up to ``train_until``."""
    snap = checkpointed(with_next_term_label(term_snapshots(src, cfg).where(F.col("t") <= max(train_until, score_term)), src.enrollments))
    model = persistence_pipeline().fit(snap.where(F.col("t") <= train_until))
    scored = model.transform(snap.where(F.col("t") == score_term))
    return scored.select("pidm", vector_to_array("probability")[1].alias("prob"))


def run_persistence_model(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return persistence_scores(Sources(spark, base_dir), cfg=cfg)


def graduation_examples(snap: DataFrame, calendar: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Snapshots of students up to the term of their first degree, labelled with
    the number of regular terms until it, the snapshot's own term counted as 1.
    The degree itself is not yet known in that term, so it is no feature."""
    codes = regular_term_codes(calendar, cfg)

    def ordinal(c: str):
        return F.size(F.filter(F.array(*[F.lit(x) for x in codes]), lambda x: x <= F.col(c)))

    return (snap.where(F.col("degree_term").isNotNull() & (F.col("t") <= F.col("degree_term")))
            .withColumn("has_degree", F.lit(0.0))
            .withColumn("terms_to_degree", (ordinal("degree_term") - ordinal("t") + 1).cast("double")))


def graduation_pipeline() -> Pipeline:
    features = list(FEATURES) + ["pace"]
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            GBTRegressor(featuresCol="features", labelCol="terms_to_degree", maxIter=40,
                                         maxDepth=4, seed=7)])


def with_pace(df: DataFrame) -> DataFrame:
    return df.withColumn("pace", F.col("cum_credits") / F.greatest(F.col("terms_so_far"), F.lit(1.0)))


def graduation_term_forecast(src: Sources, cur: int, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For students enrolled in the current term without a degree: the learned
    number of regular terms to graduation and the term it points to, next to
    the fixed projection (remaining credits over 15 per term)."""
    snap = checkpointed(term_snapshots(src, cfg))
    train = with_pace(graduation_examples(snap, src.term_calendar, cfg).where(F.col("t") < cur))
    model = graduation_pipeline().fit(train)
    current = with_pace(snap.where((F.col("t") == cur) & (F.col("has_degree") == 0)))
    pred = model.transform(current).withColumn(
        "predicted_terms", F.greatest(F.round("prediction"), F.lit(1.0)).cast("int"))
    seq = (regular_terms(src.term_calendar, cfg).where(F.col("term") >= cur)
           .withColumn("__n", F.row_number().over(Window.orderBy("term")))
           .join(src.term_calendar.select(F.col("term_code").alias("term"), "term_desc"), "term"))
    seq = bounded_broadcast(seq.select("__n", F.col("term").alias("predicted_term"),
                                       F.col("term_desc").alias("predicted_term_desc")))
    fixed = F.ceil((F.lit(float(cfg.credits_required)) - F.col("cum_credits")) / float(cfg.credits_per_term))
    out = pred.join(seq, pred["predicted_terms"] == seq["__n"], "left")
    return out.select("pidm", F.col("cum_credits").alias("credits"), "pace", "predicted_terms",
                      "predicted_term", "predicted_term_desc", fixed.cast("int").alias("fixed_rule_terms"))


def run_graduation_term_model(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    from .roster import ReportRun
    run = ReportRun.open(spark, base_dir, cfg)
    return graduation_term_forecast(run.src, run.cur, cfg)

