"""Finds passages of evaluation benchmarks in training documents.

A window is a run of consecutive words of a benchmark item. A document holds a
window only if it holds every shingle of it, so it is enough to look for one,
the window's rarest in the documents (the prefix of a set join that asks for
full containment). Where that shingle turns up, its place in the window fixes
where the window would start and end, and only there are the words compared.

The benchmark is the stated query set. It is broadcast in blocks of a bounded
number of words, and every document is held against every block. One block is
done before the next is read, so a benchmark of any size takes no more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.shared import bounded_batches, free_name, read_table
from termwise.sources.sinks import checkpointed

#: Words are ASCII digits and letters and all other characters beyond ASCII; A-Z become lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Words in a shingle, and bits of a word's number in a shingle's code.
SHINGLE, _BITS = 3, 21

FOUND = "n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _codes(ids: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of ``width`` words, -1 where one is not in the block."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    code, known = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(width):
        part = ids[k: k + n]
        code, known = code << _BITS | part, known & (part >= 0)
    return np.where(known, code, -1)


class Block:
    """Windows of some benchmark items, found through the rarest shingle of each."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.number: dict[bytes, int] = {}
        self.windows: dict[bytes, tuple[np.ndarray, set[str]]] = {}
        for item_id, words in items:
            ids = np.array([self.number.setdefault(w, len(self.number)) for w in words], np.int64)
            for at in range(max(1, len(ids) - window + 1)):
                run = ids[at: at + window]
                self.windows.setdefault(run.tobytes(), (run, set()))[1].update([item_id] if item_id is not None else [])
        self.widths = sorted({min(SHINGLE, len(run)) for run, _ in self.windows.values()})
        self.wanted = {w: np.unique(np.concatenate([_codes(run, w) for run, _ in self.windows.values() if min(SHINGLE, len(run)) == w]))
                       for w in self.widths}
        self.at: dict[tuple[int, int], list[tuple[int, np.ndarray, set[str]]]] = {}

    def _shingles(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Width, places and codes of a document's shingles that are wanted."""
        ids = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        self.ids = ids
        for width in self.widths:
            codes, wanted = _codes(ids, width), self.wanted[width]
            places = np.flatnonzero(codes >= 0)
            if len(places):
                codes = codes[places]
                there = wanted[np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)] == codes
                yield width, places[there], codes[there]

    def count(self, texts: pd.Series, seen: Counter) -> None:
        for text in texts:
            for width, _, codes in self._shingles(words_of(text)):
                seen.update(zip(repeat(width), codes.tolist()))

    def order(self, seen: dict[tuple[int, int], int]) -> None:
        """Files each window under its rarest shingle; only those are looked for from now on."""
        for run, owners in self.windows.values():
            width = min(SHINGLE, len(run))
            codes = _codes(run, width).tolist()
            place = min(range(len(codes)), key=lambda k: (seen.get((width, codes[k]), 0), codes[k]))
            self.at.setdefault((width, codes[place]), []).append((place, run, owners))
        self.wanted = {w: np.array(sorted(c for x, c in self.at if x == w), np.int64) for w in self.widths}

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        words = words_of(text)
        spans, owners = set(), set()
        for width, places, codes in self._shingles(words):
            for at, code in zip(places.tolist(), codes.tolist()):
                for place, run, whose in self.at[width, code]:
                    start = at - place
                    if start >= 0 and start + len(run) <= len(words) and np.array_equal(self.ids[start: start + len(run)], run):
                        spans.add((start, start + len(run)))
                        owners |= whose
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        return len(words), merged, sorted(owners)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[Block]:
    items, size = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if words := words_of(text):
            items.append((item_id, words))
            size += len(words)
        if size >= block_words:
            yield Block(items, window)
            items, size = [], 0
    if items:
        yield Block(items, window)


def _counter(block: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            block.value.count(batch.iloc[:, 0], seen)
        yield pd.DataFrame([(width, code, n) for (width, code), n in seen.items()], columns=["width", "code", "n"])

    return count


def _finder(block: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([block.value.find(t) for t in texts], columns=["n_words", "spans", "item_ids"])

    return find


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text", window: int = 10, block_words: int = 500_000) -> DataFrame:
    """``docs`` with a struct column ``passages`` (more underscores in front if
    the name is taken; it is the last column).

    It holds ``n_words``; ``spans``, the word ranges that windows of the
    benchmark cover, end exclusive, merged within a block of the benchmark; and
    ``item_ids`` as sorted text, each once. An item with fewer words than a
    window is a window of its own; one without words is never found. Null texts
    have no words. Rows of the same item id count as one item, and items without
    an id mark words but are not listed. An empty benchmark finds nothing.
    """
    if block_words >= 1 << _BITS - 1:
        raise ValueError(f"block_words must be under {1 << _BITS - 1}")
    bounded_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    marked, parts, ordered = docs, [], None
    for block in _blocks(benchmark, item_id_col, item_text_col, window, block_words):
        if ordered is not None:
            marked = checkpointed(marked)
            ordered.unpersist()
        plain = context.broadcast(block)
        shingles = docs.select(text_col).mapInPandas(_counter(plain), "width int, code long, n long").groupBy("width", "code").agg(F.sum("n"))
        block.order({(width, code): n for width, code, n in shingles.collect()})
        plain.unpersist()
        ordered = context.broadcast(block)
        parts.append(free_name(marked, "block"))
        marked = marked.withColumn(parts[-1], _finder(ordered)(F.col(text_col)))
    if not parts:
        @F.pandas_udf("long")
        def count(texts: pd.Series) -> pd.Series:
            return pd.Series([len(words_of(t)) for t in texts], dtype="int64")

        parts = [free_name(docs, "block")]
        marked = docs.withColumn(parts[0], F.from_json(F.lit('{"spans":[],"item_ids":[]}'), FOUND).withField("n_words", count(F.col(text_col))))
    name = free_name(docs, "passages")
    return marked.withColumn(name, F.struct(
        F.col(parts[0]).n_words.alias("n_words"),
        F.concat(*[F.col(p).spans for p in parts]).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(p).item_ids for p in parts]))).alias("item_ids"))).select(*docs.columns, name)


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                    read_table(spark, tables_dir, "benchmark"))
    covered = F.array_distinct(F.flatten(F.transform("passages.spans", lambda s: F.sequence(s.start, s.end - 1))))
    return found.select("doc_id", "passages").select(
        "doc_id", F.col("passages.n_words").alias("n_words"), F.size(covered).cast("long").alias("n_hit"),
        F.size("passages.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.item_ids", ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"))
