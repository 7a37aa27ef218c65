"""Who a record belongs to: student records of one person, and people on lists
that came without student ids.

Both jobs compare standardized contact data, and neither compares every record
with every other: records meet only where they share a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components, shared_value_links
from ..sources.tables import Sources
from .quality import standardized_contacts


def person_crosswalk(students: DataFrame) -> DataFrame:
    """pidm, person_id and records: each student record with the smallest pidm of
    its person and how many records that person has.

    Records belong to one person if their emails are equal, or their first and
    last names (in any letter case) and ZIPs, directly or through other records.
    A missing value never matches.
    """
    contacts = standardized_contacts(students)
    name = F.struct(F.lower("first").alias("first"), F.lower("last").alias("last"), "zip5")
    complete = F.col("first").isNotNull() & F.col("last").isNotNull() & F.col("zip5").isNotNull()
    values = contacts.select("pidm", F.explode(F.array(
        F.to_json(F.struct("email")), F.when(complete, F.to_json(name)))).alias("value"))
    # Without an email there is nothing in its object to compare.
    parts = connected_components(shared_value_links(values.where("value <> '{}'"), "value", "pidm"))
    owned = contacts.select("pidm").join(parts, F.col("pidm") == F.col("node"), "left").select(
        "pidm", F.coalesce("component", "pidm").alias("person_id"))
    records = owned.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return owned.join(records, "person_id").select("pidm", "person_id", "records")


def run_student_person_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One person for each student record, so that readmitted students count once."""
    return person_crosswalk(Sources(spark, base_dir).students)


def full_name(first: str | Column = "first", last: str | Column = "last") -> Column:
    return F.lower(F.concat(first, F.lit(" "), last))


def _near_forms(name: str) -> Column:
    """The name and the name without each one of its characters. Two names within
    one inserted, deleted or replaced character always have one of these in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.char_length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.char_length(name) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def match_names(entries: DataFrame, students: DataFrame) -> DataFrame:
    """For each of ``entries`` (``entry_id``, ``name``, ``zip5``): how many student
    records in the same ZIP have a name within one typing error, and the record's
    pidm if there is exactly one.

    Names are matched once for all entries or records that have them, so a
    common name costs its distinct neighbours, not its bearers' pairs. Entries
    without a name or ZIP, and records without a full name or ZIP, match nothing.
    """
    contacts = standardized_contacts(students).select("pidm", "zip5", full_name().alias("name"))
    known = contacts.where("name is not null and zip5 is not null").groupBy("zip5", "name").agg(
        F.count(F.lit(1)).alias("bearers"), F.min("pidm").alias("pidm"))
    wanted = entries.select("zip5", F.lower("name").alias("name")).where("name is not null and zip5 is not null").distinct()

    def forms(names: DataFrame) -> DataFrame:
        return names.withColumn("form", F.explode(_near_forms("name"))).withColumn("form", F.xxhash64("zip5", "form"))

    left = forms(wanted).withColumnRenamed("name", "entered").withColumnRenamed("zip5", "near")
    met = (left.join(forms(known), "form").where((F.col("near") == F.col("zip5")) & (F.levenshtein("entered", "name", 1) >= 0))
           .select("zip5", "entered", "name", "bearers", "pidm").distinct())
    found = met.groupBy("zip5", "entered").agg(F.sum("bearers").alias("candidates"), F.min("pidm").alias("pidm"))
    rows = entries.select("entry_id", F.col("zip5").alias("of_zip"), F.lower("name").alias("of_name"))
    matched = rows.join(found, (F.col("of_zip") == F.col("zip5")) & (F.col("of_name") == F.col("entered")), "left")
    return matched.select("entry_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("pidm")).alias("pidm"))
