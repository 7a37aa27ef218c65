"""Data-quality jobs over the raw extracts: per-rule violation counts,
quarantine of untrusted rows, contact standardisation, duplicate and orphan
detection, and spelling audits of codes the report rules test exactly.

Repeated rows are handled by grouping on all columns and, where each copy must
appear, regenerating the copies with ``explode``. The quarantines first deal the
rows by student into tasks of bounded size, which count them and meet the students
table in the same shuffle; elsewhere rows are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import PAIR_CHUNK, bounded_broadcast, bounded_tasks, pairs_within_groups, row_hashes
from ..sources.sinks import output_root, write_atomically
from ..sources.tables import SCHEMAS, STUDENT_KEY, TERM_KEY, Sources

# Key columns checked by the null_key rule, per table.
NULL_KEY_COLUMNS = {
    "term_calendar": ("term_code",),
    "students": ("stu_pidm",),
    "enrollment_updates": ("upd_id",),
    "gpa_lifetime": ("lgpa_pidm", "lgpa_level_code"),
}


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def null_key_columns(name: str) -> tuple[str, ...]:
    if name in NULL_KEY_COLUMNS:
        return NULL_KEY_COLUMNS[name]
    return tuple(c for c in (STUDENT_KEY.get(name), TERM_KEY.get(name)) if c)


def source_validation(src: Sources, tables: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Per (table, rule): violations and the table's row count.

    Rules: null_key, repeated_row (rows minus distinct rows), unknown_term
    (term not in the calendar) and orphan_student (pidm not in students).
    Each table is read once, and all go through one shuffle as their keys and
    two hashes of the row, which tell rows from distinct rows. Their counts per
    student and term meet the calendar and the students in one join each.
    """
    rules, rows = [], None
    for name in tables:
        df = src.table(name)
        term = TERM_KEY.get(name)
        pidm = STUDENT_KEY.get(name) if name != "students" else None
        rules += [(name, "null_key"), (name, "repeated_row")]
        rules += [(name, "unknown_term")] * bool(term) + [(name, "orphan_student")] * bool(pidm)
        null_key = reduce(Column.__or__, [F.col(c).isNull() for c in null_key_columns(name)])
        part = df.select(F.lit(name).alias("table_name"), (F.col(pidm) if pidm else F.lit(None).cast("long")).alias("__pidm"),
                         (F.col(term) if term else F.lit(None).cast("int")).alias("__term"), null_key.alias("__null"), *row_hashes(df.columns))
        rows = part if rows is None else rows.unionByName(part)
    keys = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
            .groupBy("table_name", "__pidm", "__term", "__null").agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__distinct")))
    terms = bounded_broadcast(src.term_calendar.select(F.col("term_code").alias("__term")).distinct()
                              .withColumn("__known_term", F.lit(True)))
    students = (src.students.select(F.col("stu_pidm").alias("__pidm")).distinct()
                .withColumn("__known_student", F.lit(True)))

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("__n")).otherwise(0))

    totals = keys.join(terms, "__term", "left").join(students, "__pidm", "left").groupBy("table_name").agg(
        F.sum("__n").alias("rows"), F.create_map(
            F.lit("null_key"), count(F.col("__null")),
            F.lit("repeated_row"), F.sum(F.col("__n") - F.col("__distinct")),
            F.lit("unknown_term"), count(F.col("__term").isNotNull() & F.col("__known_term").isNull()),
            F.lit("orphan_student"), count(F.col("__pidm").isNotNull() & F.col("__known_student").isNull())).alias("__found"))
    # An empty table has no totals, but its rules are listed all the same.
    listed = src.spark.createDataFrame(rules, "table_name string, rule string")
    return listed.join(totals, "table_name", "left").select(
        "table_name", "rule", F.coalesce(F.col("__found")[F.col("rule")], F.lit(0)).alias("violations"),
        F.coalesce("rows", F.lit(0)).alias("rows"))


COPY_CHUNK = 100_000


def copies_of(groups: DataFrame, n: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """``n`` rows for each row of ``groups``.

    A group is first cut into chunks of at most ``chunk`` copies; the chunk
    rows are spread round-robin over the cluster before each is expanded, so a
    row repeated millions of times is regenerated by many tasks, not one.
    """
    copies = F.col(n)
    chunks = groups.where(copies > 0).withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((copies - 1) / chunk))))
    chunks = chunks.withColumn("__size", F.least(F.lit(chunk), copies - F.col("__chunk") * chunk))
    spread = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    return spread.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__size")))).drop(
        "__chunk", "__size", "__copy")


def _quarantine(df: DataFrame, reason: Column, out_cols: list[str],
                flagged: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantined-with-reason).

    Identical rows are counted first; ``flagged`` then adds the columns that
    ``reason`` reads. All ``n`` copies of a row with a reason are quarantined; of
    any other row one copy is clean and ``n - 1`` are quarantined as ``repeated_row``.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    tagged = flagged(groups).withColumn("__reason", reason)
    clean = tagged.where(F.col("__reason").isNull()).select(*df.columns)
    surplus = F.when(F.col("__reason").isNull(), F.col("__n") - 1).otherwise(F.col("__n"))
    bad = tagged.select(*out_cols, F.coalesce("__reason", F.lit("repeated_row")).alias("reason"), surplus.alias("__n"))
    return clean, copies_of(bad, "__n").drop("__n")


def _membership_flags(df: DataFrame, src: Sources, pidm: str, term: str, tasks: int) -> DataFrame:
    terms = bounded_broadcast(src.term_calendar.select(F.col("term_code").alias("__kt")).distinct()
                              .withColumn("__term_ok", F.lit(True)))
    studs = (src.students.select(F.col("stu_pidm").alias("__kp")).repartition(tasks, "__kp").distinct()
             .withColumn("__stu_ok", F.lit(True)))
    out = df.join(terms, F.col(term) == F.col("__kt"), "left").drop("__kt")
    return out.join(studs, F.col(pidm) == F.col("__kp"), "left").drop("__kp")


def _quarantine_by_student(df: DataFrame, src: Sources, pidm: str, term: str, reason: Column,
                           out_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """:func:`_quarantine` with the term and student known to ``reason`` as ``__term_ok``
    and ``__stu_ok``. Rows and students are dealt alike, so each row is shuffled once."""
    tasks = bounded_tasks(df)
    return _quarantine(df.repartition(tasks, pidm), reason, out_cols,
                       lambda rows: _membership_flags(rows, src, pidm, term, tasks))


def split_enrollments(src: Sources) -> tuple[DataFrame, DataFrame]:
    """(clean enrollments, quarantined rows with reason)."""
    reason = (F.when(F.col("enr_pidm").isNull() | F.col("enr_term_code").isNull(), F.lit("null_key"))
              .when(F.col("__term_ok").isNull(), F.lit("unknown_term"))
              .when(F.col("__stu_ok").isNull(), F.lit("unknown_student")))
    return _quarantine_by_student(src.enrollments, src, "enr_pidm", "enr_term_code", reason,
                                  ["enr_pidm", "enr_term_code", "enr_program_code", "enr_activity_ts"])


def split_registrations(src: Sources) -> tuple[DataFrame, DataFrame]:
    """(clean registrations, quarantined rows with reason)."""
    reason = (F.when(F.col("reg_pidm").isNull() | F.col("reg_term_code").isNull(), F.lit("null_key"))
              .when(F.col("__term_ok").isNull(), F.lit("unknown_term"))
              .when(F.col("__stu_ok").isNull(), F.lit("unknown_student"))
              .when(F.col("reg_crse_status_code").isNull(), F.lit("null_status")))
    return _quarantine_by_student(src.registrations, src, "reg_pidm", "reg_term_code", reason,
                                  ["reg_pidm", "reg_term_code", "reg_crn", "reg_loaded_ts"])


def write_split(spark: SparkSession, clean: DataFrame, bad: DataFrame, table: str,
                out_dir: str | None) -> DataFrame:
    """Write the clean table and the quarantine folder; return the quarantine as written."""
    root = (out_dir or output_root(spark)).rstrip("/")
    write_atomically(clean, f"{root}/clean/{table}")
    path = write_atomically(bad, f"{root}/quarantine/{table}")
    return spark.read.parquet(path)


def run_enrollment_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine untrusted enrollment rows; writes clean and quarantined tables."""
    clean, bad = split_enrollments(Sources(spark, base_dir))
    return write_split(spark, clean, bad, "enrollments", out_dir)


def run_registration_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine untrusted registration rows; writes clean and quarantined tables."""
    clean, bad = split_registrations(Sources(spark, base_dir))
    return write_split(spark, clean, bad, "registrations", out_dir)


def run_source_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_validation(Sources(spark, base_dir))


def standardized_contacts(students: DataFrame) -> DataFrame:
    """Trimmed names, validated lower-case email, five-digit ZIP, two-letter state."""
    def blank_to_null(x: Column) -> Column:
        return F.when(x != "", x)

    email = F.lower(trim_ws("stu_email"))
    zip_part = trim_ws(F.split(F.col("stu_zip"), "-", 2).getItem(0))
    zip_fixed = F.when(F.length(zip_part) == 4, F.concat(F.lit("0"), zip_part)).otherwise(zip_part)
    state = F.upper(trim_ws("stu_state"))
    return students.select(
        F.col("stu_pidm").alias("pidm"), F.col("stu_id").alias("id"),
        blank_to_null(trim_ws("stu_first")).alias("first"),
        blank_to_null(trim_ws("stu_last")).alias("last"),
        F.when(email.rlike(r"^[^@]+@[^@]+$"), email).alias("email"),
        F.when(zip_fixed.rlike(r"^[0-9]{5}$"), zip_fixed).alias("zip5"),
        F.when(state.rlike(r"^[A-Z]{2}$"), state).alias("state"))


def run_student_contact_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardized_contacts(Sources(spark, base_dir).students)


def duplicate_enrollment_keys(enrollments: DataFrame) -> DataFrame:
    """Student-terms with two or more rows: all rows, distinct rows, programs.

    One chain of partial aggregates: per distinct row (its copies), per
    (student, term, program), then per student-term.
    """
    rows = enrollments.groupBy(*enrollments.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_program = rows.groupBy("enr_pidm", "enr_term_code", "enr_program_code").agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    per_key = per_program.groupBy(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("termcode")).agg(
        F.sum("__rows").cast("long").alias("n_rows"),
        F.sum("__distinct").cast("long").alias("n_distinct"),
        F.count("enr_program_code").cast("long").alias("n_programs"))
    return per_key.where(F.col("n_rows") >= 2)


def run_duplicate_enrollment_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_enrollment_keys(Sources(spark, base_dir).enrollments)


def registration_enrollment_orphans(enrollments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Student-terms with registrations but no enrollment row (aggregated before the join)."""
    regs = registrations.groupBy(F.col("reg_pidm").alias("pidm"), F.col("reg_term_code").alias("termcode")).agg(
        F.count(F.lit(1)).cast("long").alias("n_registrations"),
        F.sum(F.col("reg_crse_status_code").isin("RE", "RW").cast("long")).alias("__act"))
    enrolled = enrollments.select(F.col("enr_pidm").alias("pidm"), F.col("enr_term_code").alias("termcode"))
    orphans = regs.join(enrolled, ["pidm", "termcode"], "left_anti")
    return orphans.select("pidm", "termcode", "n_registrations",
                          F.coalesce(F.col("__act"), F.lit(0)).cast("long").alias("n_active"))


def run_registration_enrollment_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    return registration_enrollment_orphans(src.enrollments, src.registrations)


def partnership_spelling_audit(enrollments: DataFrame) -> DataFrame:
    """Raw partnership values sharing a trimmed, lower-cased form with another value."""
    raw = (enrollments.where(F.col("enr_partnership_type").isNotNull())
           .groupBy(F.col("enr_partnership_type").alias("raw"))
           .agg(F.count(F.lit(1)).cast("long").alias("rows"))
           .withColumn("canonical", F.lower(trim_ws("raw"))))
    variants = raw.groupBy("canonical").agg(F.count(F.lit(1)).cast("long").alias("variants"))
    return raw.join(variants, "canonical").where(F.col("variants") >= 2).select(
        "raw", "canonical", "rows", "variants")


def run_partnership_spelling_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return partnership_spelling_audit(Sources(spark, base_dir).enrollments)


def duplicate_student_contacts(students: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Unordered pairs of students whose trimmed, lower-cased emails are equal.

    The pairs of one address are generated bucket by bucket
    (:func:`pairs_within_groups`), so an address shared by a large share of all
    students is paired by many tasks.
    """
    keyed = (students.select(F.col("stu_pidm").alias("pidm"), F.lower(trim_ws("stu_email")).alias("email"))
             .where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("pidm").isNotNull()))
    pairs = pairs_within_groups(keyed, ["email"], "pidm", chunk)
    return pairs.select(F.col("item_a").alias("pidm_a"), F.col("item_b").alias("pidm_b"), "email")


def run_duplicate_student_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_student_contacts(Sources(spark, base_dir).students)


def students_by_state_zip(students: DataFrame) -> DataFrame:
    """Counts per (state, ZIP3), per state and overall, from one rollup."""
    zip_raw = F.col("stu_zip")
    zip_fixed = F.when(F.length(zip_raw) == 4, F.concat(F.lit("0"), zip_raw)).otherwise(zip_raw)
    keyed = students.select(F.upper(trim_ws("stu_state")).alias("state"),
                            F.substring(zip_fixed, 1, 3).alias("zip3"))
    rolled = keyed.rollup("state", "zip3").agg(F.count(F.lit(1)).cast("long").alias("students"),
                                               F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state", "zip3", "students")


def run_students_by_state_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return students_by_state_zip(Sources(spark, base_dir).students)

