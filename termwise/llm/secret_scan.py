"""Finds credentials in text.

Three patterns catch what is marked as a secret by its surroundings or form.
The rest are strings that merely look random: two Markov models of character
pairs, one of random strings and one of ordinary identifiers, are compared by
the log of their likelihood ratio. The best stretch of a string counts, so that
ordinary words joined to a secret do not hide it. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.shared import let, read_table, text_or_empty

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in their order, with patterns. An assigned value has 12 characters or more.
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
RANDOM = "random"
#: Strings that the Markov models judge.
_CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
_BLOCK, _ASCII = 128, 128
#: Least score of a secret where there are no samples to learn it from.
MIN_RATIO = 10.0
#: No secret scores less, as texts hold more kinds of ordinary strings than the samples.
LOWEST = 5.0


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, body) of all matches from left to right, in code points, end exclusive.

    A match starts after all gaps and matches before it. Those are summed up by
    blocks, so that a text with very many matches takes little longer for each."""
    none = F.array().cast("array<struct<start:int,end:int,body:string>>")

    def located(found: Column) -> Column:
        sizes = F.transform(F.arrays_zip(found.bodies.alias("body"), F.slice(found.gaps, 1, F.size(found.bodies)).alias("gap")),
                            lambda x: F.struct(F.length(x["body"]).alias("body"), F.length(x["gap"]).alias("gap")))
        return let(F.struct(found.bodies.alias("bodies"), sizes.alias("sizes"), F.transform(sizes, lambda x: x.body + x.gap).alias("steps")), summed)

    def summed(x: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(x.steps) - 1) / _BLOCK).cast("int")), lambda b: _sum(F.slice(x.steps, b * _BLOCK + 1, _BLOCK)))
        return let(blocks, lambda totals: let(F.transform(totals, lambda _, b: _sum(F.slice(totals, F.lit(1), b))), lambda before: F.transform(
            x.bodies, lambda body, i: let(
                F.get(before, F.floor(i / _BLOCK).cast("int")) + _sum(F.slice(x.steps, i - i % _BLOCK + 1, i % _BLOCK)) + F.get(x.sizes, i).gap,
                lambda start: F.struct(start.alias("start"), (start + F.length(body)).alias("end"), body.alias("body"))))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda bodies: F.when(F.size(bodies) == 0, none).otherwise(
        let(F.struct(bodies.alias("bodies"), F.split(text, pattern, -1).alias("gaps")), located)))


def _pairs(word: Column) -> Column:
    """A number for each two neighbouring characters. The word is split once, as
    looking up each character from the start would take long in long words."""
    codes = F.transform(F.slice(F.split(word, ""), F.lit(1), F.length(word)), F.ascii)
    return let(codes, lambda c: F.transform(F.slice(c, F.lit(2), F.size(c)), lambda second, i: F.get(c, i) * _ASCII + second))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random against ordinary.

    ``samples`` has the columns ``word`` (ASCII) and ``random`` (boolean). Pairs
    are counted over all samples; 2 x 128 x 128 counts reach the driver at most.
    Pairs count half a time more than seen, so no samples give a ratio of one."""
    pairs = samples.where(F.length("word") > 1).select("random", F.explode(_pairs(F.col("word"))).alias("pair"))
    seen = {(r.random, r.pair): r.n for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    table = []
    for first in range(_ASCII):
        row = {kind: [seen.get((kind, first * _ASCII + second), 0) + 0.5 for second in range(_ASCII)] for kind in (True, False)}
        ratio = log(sum(row[False]) / sum(row[True]))
        table += [log(a / b) + ratio for a, b in zip(row[True], row[False])]
    return table


def _score(word: Column, table: Column) -> Column:
    """The highest sum of log-likelihood ratios over any stretch of a word."""
    start = F.struct(F.lit(0.0).alias("here"), F.lit(0.0).alias("best"))
    return F.aggregate(_pairs(word), start, lambda x, pair: F.struct(
        F.greatest(x.here + F.get(table, pair), F.lit(0.0)).alias("here"), F.greatest(x.best, x.here + F.get(table, pair)).alias("best")), lambda x: x.best)


def _table(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")


def train_detector(samples: DataFrame) -> tuple[list[float], float]:
    """The ratios of ``train_markov`` and the least score of a secret.

    A fifth of the samples is held out. The least score is the lowest that all but 0.1%
    of the ordinary ones stay below, so that as many random ones as possible are found,
    but no more than what 99% of the random ones reach with 16 characters."""
    held_out = F.pmod(F.xxhash64("word"), F.lit(5)) == 0
    ratios = train_markov(samples.where(~held_out))
    scored = samples.where(held_out & (~F.col("random") | (F.length("word") >= 16))).select(
        "random", _score(F.when(F.col("random"), F.right("word", F.lit(16))).otherwise(F.col("word")), _table(ratios)).alias("score"))
    reached, ordinary = scored.agg(F.percentile_approx(F.when(F.col("random"), F.col("score")), 0.01, 10_000),
                                   F.percentile_approx(F.when(~F.col("random"), F.col("score")), 0.999, 10_000)).first()
    return ratios, MIN_RATIO if reached is None or ordinary is None else max(min(reached, ordinary), LOWEST)


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from a corpus: what the patterns find is random; long words of letters alone are ordinary."""
    text = text_or_empty(text_col)
    value = F.filter(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)), lambda v: F.length(v) >= 12)
    found = F.concat(value, *[F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0)) for k in ("access", "hex")])
    words = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z_]{11,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    both = F.concat(F.transform(found, lambda w: F.struct(w.alias("word"), F.lit(True).alias("random"))),
                    F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(False).alias("random"))))
    return docs.select(F.explode(both).alias("sample")).select("sample.*")


def _overlaps(spans: Column, match: Column) -> Column:
    """Whether one of the spans, which are sorted and apart from each other, shares a character with the match.

    Only the first span that ends after the match's start can; halving finds it among any number of spans."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))

    def halve(x: Column, _: Column) -> Column:
        middle = F.floor((x.low + x.high) / 2).cast("int")
        ends_after = F.get(spans, middle).end > match.start
        return F.when(x.low >= x.high, x).when(ends_after, F.struct(x.low.alias("low"), middle.alias("high"))).otherwise(F.struct((middle + 1).alias("low"), x.high.alias("high")))

    first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve, lambda x: x.low)
    return F.coalesce(F.get(spans, first).start < match.end, F.lit(False))


def find_secrets(text: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """Array of (start, kind number, end, kind), in that order, for each secret in a text.

    Kinds are those of ``PATTERNS``, then ``random``: a string of 16 or more
    characters with a stretch that is at least exp(``min_ratio``) times as likely
    random as part of an identifier, and that touches no other secret. Null and empty texts
    have none. Positions count code points; ends are exclusive."""
    table = _table(ratios)
    span = lambda m, number, kind: F.struct(m.start.alias("start"), F.lit(number).alias("number"), m.end.alias("end"), F.lit(kind).alias("kind"))

    def spans(number: int, kind: str) -> Column:
        found = _matches(text, PATTERNS[kind])
        if kind == "assign":
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m.body, ASSIGNED, 1)) >= 12)
        return F.transform(found, lambda m: span(m, number, kind))

    odd = F.filter(_matches(text, _CANDIDATE), lambda m: _score(m.body, table) >= min_ratio)
    parts = F.struct(*[spans(k, kind).alias(kind) for k, kind in enumerate(PATTERNS)], odd.alias("odd"))
    touches = lambda x, m: reduce(Column.__or__, [_overlaps(x[kind], m) for kind in PATTERNS])
    return let(parts, lambda x: F.array_sort(F.concat(*[x[kind] for kind in PATTERNS], F.transform(
        F.filter(x.odd, lambda m: ~touches(x, m)), lambda m: span(m, len(PATTERNS), RANDOM)))))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts for each pattern, and all places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets(text_or_empty("text"), *train_detector(labelled_samples(docs))).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, [*PATTERNS, RANDOM]), F.sha2(listed(F.filter("found", lambda s: s.kind != RANDOM)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
