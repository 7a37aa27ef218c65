"""Ranks documents for queries by the words they share, exactly.

A block of documents is turned into a bit-sliced Bloom signature: each slice has
one bit a document, and a word sets its document's bit in a few slices. The
slices of a word, taken together, mark every document that has it, and a few
others. Summing a query's word weights over these marks therefore never gives a
document less than its share, and with the most that any of its words can count
there it is an upper bound of its score. Documents whose bound is under the
scores already found are left out; all others are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.llm.decontamination import words_of
from termwise.llm.shared import bounded_batches, read_table
from termwise.sources.sinks import checkpointed

#: Slices a word sets, slices for each word of the document that has the most, and documents in a block.
_HASHES, _SPARE, _BLOCK = 2, 8, 2048


def saturated(count: int | np.ndarray, length: int | np.ndarray) -> int | np.ndarray:
    """What ``count`` occurrences of a word are worth in a document of relative ``length``
    (75 and 25 for each average document), in millionths of the word's weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * length)


@dataclass
class Queries:
    """A block of queries: for each the numbers of its words, repeats included, and the words' weights."""

    words: dict[bytes, int]
    items: list[np.ndarray]
    top: int
    documents: int = 0
    terms: int = 0
    weights: np.ndarray | None = None

    def count(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Documents that have each word; under -1 those with any word, under -2 all their words."""
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                words = words_of(text)
                seen[-2] += len(words)
                seen[-1] += bool(words)
                seen.update(map(self.words.__getitem__, self.words.keys() & set(words)))
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    def weigh(self, counts: dict[int, int]) -> None:
        self.documents, self.terms = counts.get(-1, 0), counts.get(-2, 0)
        rare = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(k, 0) + 1))) for k in range(len(self.words))]
        self.weights = np.array(rare, np.int64)

    def search(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best documents of a task for each query."""
        best: list[list[tuple[int, int]]] = [[] for _ in self.items]
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                self._search_block(batch.iloc[at: at + _BLOCK], best)
        found = [(query, -doc, score) for query, kept in enumerate(best) for score, doc in kept]
        yield pd.DataFrame(found, columns=["query", "doc", "score"])

    def _search_block(self, docs: pd.DataFrame, best: list[list[tuple[int, int]]]) -> None:
        ids, counts, lengths = [], [], []
        for doc, text in zip(docs.iloc[:, 0], docs.iloc[:, 1]):
            words = words_of(text)
            known = Counter(filter(self.words.__contains__, words))
            if known:
                ids.append(int(doc))
                counts.append({self.words[w]: n for w, n in known.items()})
                lengths.append(75 + 25 * len(words) * self.documents // self.terms)
        if not ids:
            return
        slices, places = self._signature(counts)
        worth = saturated(np.array([max(c.values()) for c in counts], np.int64), np.array(lengths, np.int64))
        for query, words in enumerate(self.items):
            marks = np.bitwise_and.reduce(slices[places[words]], axis=1)
            bound = self.weights[words].astype(float) @ np.unpackbits(marks, axis=1, count=len(ids)) * worth
            kept = best[query]
            # The most promising first, so that the others are measured against good scores.
            for doc in np.argsort(-bound, kind="stable").tolist():
                if bound[doc] <= 0 or len(kept) == self.top and bound[doc] < kept[0][0]:
                    break
                score = sum(int(self.weights[w]) * saturated(n, lengths[doc]) for w in words.tolist() if (n := counts[doc].get(w)))
                if score > 0:
                    (heapq.heappush if len(kept) < self.top else heapq.heappushpop)(kept, (score, -ids[doc]))

    def _signature(self, counts: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The slices, packed along the documents, and the slices of each word."""
        size = 1 << (_SPARE * max(map(len, counts))).bit_length()
        number = np.arange(len(self.words), dtype=np.uint64)[:, None] + np.uint64(1)
        odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F][:_HASHES], np.uint64)
        places = (number * odd >> np.uint64(40)).astype(np.int64) % size
        slices = np.zeros((size, (len(counts) + 7) // 8), np.uint8)
        docs = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        words = np.fromiter((w for c in counts for w in c), np.int64, len(docs))
        for k in range(_HASHES):
            np.bitwise_or.at(slices, (places[words, k], docs >> 3), (128 >> (docs & 7)).astype(np.uint8))
        return slices, places


def _blocks(queries: DataFrame, id_col: str, text_col: str, top: int, block_words: int) -> Iterator[tuple[list, Queries]]:
    ids, block, size = [], Queries({}, [], top), 0
    for item_id, text in queries.select(id_col, text_col).toLocalIterator():
        if words := words_of(text):
            ids.append(item_id)
            block.items.append(np.array([block.words.setdefault(w, len(block.words)) for w in words], np.int64))
            size += len(words)
        if size >= block_words:
            yield ids, block
            ids, block, size = [], Queries({}, [], top), 0
    if ids:
        yield ids, block


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", block_words: int = 500_000) -> DataFrame:
    """The ``top`` documents for each query that score above zero: the query's id,
    ``rank`` from 1, the document's id and ``score``. Equal scores are ranked by
    ascending document id, which must be an integer.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased. Null and empty texts have no words, neither
    count as documents nor match. Rows that repeat an id are ranked each for
    itself, and rows without a document id are left out. Other columns are left
    out. Queries are searched in blocks of ``block_words`` words, one after the
    other, which bounds what a task and the session's own process hold of them.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    named = docs.where(F.col(id_col).isNotNull())
    result = None
    for ids, block in _blocks(queries, query_id_col, query_text_col, top, block_words):
        plain = spark.sparkContext.broadcast(block)
        counted = named.select(text_col).mapInPandas(_call(plain, "count"), "word long, n long").groupBy("word").agg(F.sum("n"))
        block.weigh(dict(map(tuple, counted.collect())))
        plain.unpersist()
        weighed = spark.sparkContext.broadcast(block)
        found = named.select(id_col, text_col).mapInPandas(_call(weighed, "search"), "query int, doc long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(ids)), queries.select(F.lit(0).alias("query"), query_id_col).schema)
        part = checkpointed(ranked.join(F.broadcast(names), "query").select(query_id_col, "rank", F.col("doc").alias(id_col), "score"))
        weighed.unpersist()
        result = part if result is None else result.unionByName(part)
    if result is None:
        return queries.limit(0).select(query_id_col, F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col), F.lit(0).cast("long").alias("score"))
    return result


def _call(queries: Broadcast, method: str):
    return lambda batches: getattr(queries.value, method)(batches)


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item, which show where a model may have seen it."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
