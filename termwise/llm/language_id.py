"""Language identification that weighs all there is to know about a text.

Four kinds of evidence meet by Bayes' rule: the text itself (letter trigrams),
the language its markup declares, and the languages usual for its host. A host
with few texts leans on the hosts of its address suffix, and a suffix with few
texts on the whole corpus. How far a declaration can be trusted, and what hosts
and suffixes usually hold, is counted over the whole corpus from what the texts
alone suggest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.markup import declared_language, host, page_text
from termwise.llm.shared import bounded_batches, free_name, read_table
from termwise.operators.relational import bounded_broadcast
from termwise.sources.sinks import checkpointed

UNKNOWN = "und"
#: Letters in lower case, and all bytes beyond ASCII; everything else is a gap between words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_CODES, _CHUNK = 1 << 16, 1 << 20
#: Trigrams that count in full; longer texts count as one of this length, as neighbours are not independent.
_WEIGHT = 60
#: Texts that a host or suffix needs for its own counts to weigh as much as those above it.
_LEAN = 10.0


def _trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Codes of trigrams that hold a letter, a part of the text at a time."""
    data = np.frombuffer((" " + (text or "") + " ").lower().encode("utf-8", "replace").translate(_LETTERS), np.uint8)
    for at in range(0, len(data) - 2, _CHUNK):
        part = data[at: at + _CHUNK + 2].astype(np.uint32)
        code = (part[:-2] * 31 + part[1:-1]) * 1021 + part[2:]
        yield (code[(part[:-2] != 32) | (part[1:-1] != 32)] & (_CODES - 1)).astype(np.int64)


def train_trigrams(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and each trigram code's log-probability in each.

    All labelled texts are counted where they lie; what reaches the driver is a
    fixed number of codes for each language. Rows without a language are left
    out, and no labelled rows give no languages."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_CODES, np.int64))
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"]):
                for codes in _trigrams(text):
                    np.add.at(seen[language], codes, 1)
        for language, counts in seen.items():
            codes = np.flatnonzero(counts)
            yield pd.DataFrame({"language": language, "code": codes, "n": counts[codes]})

    bounded_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where("language is not null")
    counts = (rows.mapInPandas(count, "language string, code int, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
              .groupBy("language").agg(F.collect_list(F.struct("code", "n")).alias("counts")).orderBy("language").collect())
    table = np.full((_CODES, len(counts)), 0.5)
    for k, row in enumerate(counts):
        codes, n = np.array(row.counts).T
        table[codes, k] += n
    return [row.language for row in counts], np.log(table / table.sum(axis=0))


def _text_scores(table: Broadcast) -> Callable[[Column], Column]:
    """Log-likelihood of a text in each language and, last, as no language at all; null without letters."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            total, n = np.zeros(table.value.shape[1]), 0
            for codes in _trigrams(text):
                total += table.value[codes].sum(axis=0)
                n += len(codes)
            out.append([*(total * min(1.0, _WEIGHT / n)), -np.log(_CODES) * min(n, _WEIGHT)] if n else None)
        return pd.Series(out)

    return score


def _best(scores: Column, names: list[str]) -> Column:
    return F.element_at(F.lit(names), F.array_position(scores, F.array_max(scores)).cast("int"))


def _shares(tally: DataFrame, key: str, names: list[str], counts: str) -> DataFrame:
    """For each value of ``key``, how many texts are in each language."""
    return bounded_broadcast(checkpointed(tally.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array(*[F.sum(F.when(F.col("language") == name, F.col("n")).otherwise(0)).cast("double") for name in names]).alias(counts))))


def identify_languages(records: DataFrame, model: tuple[list[str], np.ndarray], text: Column, declared: Column, host: Column,
                       min_confidence: float = 0.5) -> DataFrame:
    """``records`` with last columns ``language`` and ``confidence`` (more
    underscores in front where a name is taken).

    ``declared`` and ``host`` may be null: that evidence is then missing. The
    address suffix is what follows the host's last dot. The language is ``und``
    and its text rejected if the text has no letter, if it looks like none of
    the languages, or if no language reaches ``min_confidence``.
    """
    names, table = model
    language, confidence = free_name(records, "language"), free_name(records, "confidence")
    if not names:
        return records.withColumns({language: F.lit(UNKNOWN), confidence: F.lit(0.0)})
    scores, names = _text_scores(records.sparkSession.sparkContext.broadcast(table)), [*names, UNKNOWN]
    own = {k: free_name(records, f"evidence_{k}") for k in ("text", "host", "suffix", "declared", "host_n", "suffix_n", "declared_n")}
    known = records.withColumns({own["text"]: scores(text), own["host"]: host, own["suffix"]: F.substring_index(host, ".", -1), own["declared"]: declared})
    # Texts without a language are left out of the stored counts: a filter on the scores would compute them a second time.
    tally = checkpointed(known.groupBy(*[F.col(own[k]) for k in ("host", "suffix", "declared")], _best(F.col(own["text"]), names).alias("language"))
                         .agg(F.count("*").alias("n"))).where("language is not null")
    totals = dict(tally.groupBy("language").agg(F.sum("n")).collect())
    share = np.array([totals.get(name, 0) + 1.0 for name in names])
    for key in ("host", "suffix", "declared"):
        known = known.join(_shares(tally, own[key], names, own[f"{key}_n"]), own[key], "left")

    def lean(counts: str, above: Column) -> Column:
        n = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.when(F.col(counts).isNull(), above).otherwise(F.zip_with(counts, above, lambda c, p: (c + _LEAN * p) / (n + _LEAN)))

    prior = lean(own["host_n"], lean(own["suffix_n"], F.lit((share / share.sum()).tolist())))
    trust = F.coalesce(F.zip_with(own["declared_n"], F.lit((share + _LEAN).tolist()), lambda c, n: (c + 0.1) / n), F.lit([1.0] * len(names)))
    fused = known.withColumn(own["text"], F.zip_with(own["text"], F.zip_with(prior, trust, lambda p, q: F.log(p * q)), lambda s, p: s + p))
    sure = 1 / F.aggregate(own["text"], F.lit(0.0), lambda a, s: a + F.exp(s - F.array_max(own["text"])))
    best = F.when(sure >= min_confidence, _best(F.col(own["text"]), names)).otherwise(UNKNOWN)
    return fused.withColumns({language: best, confidence: F.coalesce(sure, F.lit(0.0))}).select(*records.columns, language, confidence)


def run_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents and web pages.

    A document's declared language is its ``lang`` and its host its source; a
    page declares its language in its markup and has its host in its address.
    The letter model learns from all documents."""
    documents = read_table(spark, tables_dir, "documents")
    both = documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("markup"), F.col("source").alias("site"))
    pages = read_table(spark, tables_dir, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", page_text(F.col("html")).alias("text"), declared_language(F.col("html")).alias("markup"), host(F.col("url")).alias("site"))
    found = identify_languages(both.unionByName(pages), train_trigrams(documents), F.col("text"), F.col("markup"), F.col("site"))
    return found.select("doc_id", "page_id", F.col("markup").alias("declared"), "site", "language", "confidence")
