"""A student-level extract for outside researchers in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import output_root, write_atomically
from ..sources.tables import Sources
from .quality import copies_of, standardized_contacts

#: What a student could be recognized by, the first to be hidden last.
TRAITS = ("entry_year", "level", "state", "zip3")


def student_traits(students: DataFrame, enrollments: DataFrame, degrees: DataFrame) -> DataFrame:
    """How many students share each combination of traits, number of terms and degree."""
    terms = enrollments.groupBy(F.col("enr_pidm").alias("pidm"), "enr_term_code").agg(F.min("enr_level_code").alias("level"))
    per = terms.groupBy("pidm").agg(F.min(F.struct("enr_term_code", "level")).alias("entry"), F.count(F.lit(1)).alias("terms"))
    contacts = standardized_contacts(students).select("pidm", "state", F.substring("zip5", 1, 3).alias("zip3"))
    awarded = degrees.select(F.col("deg_pidm").alias("pidm"), F.lit(True).alias("degree")).distinct()
    rows = per.join(contacts, "pidm", "left").join(awarded, "pidm", "left").select(
        F.floor(F.col("entry.enr_term_code") / 100).cast("int").alias("entry_year"), "entry.level", "state", "zip3", "terms",
        F.coalesce("degree", F.lit(False)).alias("degree"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("students"))


def hide_small_groups(counts: DataFrame, least: int) -> DataFrame:
    """``counts`` with home areas hidden where fewer than ``least`` students share all traits.

    Students in small groups lose their ZIP area and are grouped anew among
    themselves, then their state; those still in a small group are left out."""
    released, rest = None, counts
    for hidden in ((), ("zip3",), ("zip3", "state")):
        rest = rest.withColumns({c: F.lit(None).cast("string") for c in hidden}).withColumn("group", F.sum("students").over(Window.partitionBy(*TRAITS)))
        large = rest.where(F.col("group") >= least).drop("group")
        released = large if released is None else released.unionByName(large)
        rest = rest.where(F.col("group") < least).drop("group")
    return released


def research_extract(students: DataFrame, enrollments: DataFrame, degrees: DataFrame, least: int = 10) -> DataFrame:
    """One row per released student, without any id and in the order of the values.

    Fails if a released group has fewer than ``least`` students."""
    counts = hide_small_groups(student_traits(students, enrollments, degrees), least)
    small = counts.groupBy(*TRAITS).agg(F.sum("students").alias("n")).where(F.col("n") < least)
    if found := small.first():
        raise RuntimeError(f"a released group has only {found.n} students: {found}")
    return copies_of(counts, "students").select(*TRAITS, "terms", "degree").orderBy(*TRAITS, "terms", "degree")


def run_research_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the extract and return it as read back."""
    src = Sources(spark, base_dir)
    root = (out_dir or output_root(spark)).rstrip("/")
    return spark.read.parquet(write_atomically(research_extract(src.students, src.enrollments, src.degrees_awarded), f"{root}/research_extract"))
