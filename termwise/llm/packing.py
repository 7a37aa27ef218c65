"""Packs documents into training sequences of equal length.

All documents are thought of as one long line of tokens that is cut every
``length`` tokens. Each partition numbers its own tokens while it tokenizes;
running totals over the partitions then say where in the line each document
starts, and so which sequences it falls into. No row is shuffled. Only the last
sequence can be shorter than the others.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.shared import bounded_batches, read_table
from termwise.sources.sinks import checkpointed

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "array<struct<start:long,length:long,sequence_id:long,offset:long,ids:binary>>"
_BLANKS = re.compile(r"\s\s")


class Tokenizer:
    """Token ids of texts, as little-endian 16 or 32-bit numbers.

    Only runs of blanks need the split's look ahead, which is slow; texts
    without any are split by the same pattern without it."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.runs, self.single = (
            tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
            for split in (SPLIT, SPLIT.replace(r"\s+(?!\S)|", "")))
        self.kind = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        plain = self.runs if _BLANKS.search(text) else self.single
        return plain.encode_to_numpy(text, allowed_special="all").astype(self.kind).tobytes()


def default_vocabulary() -> str:
    """The 50,000-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    with open(vocabulary, "rb") as lines:
        return Tokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _tokens(text: Column, vocabulary: str, end_id: int) -> Column:
    """The ids, their count, and how many the partition had before."""

    @F.pandas_udf("ids binary, n long, before long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer, total = load_tokenizer(vocabulary), 0
        end = np.array([end_id], tokenizer.kind).tobytes()
        for texts in batches:
            ids = [tokenizer.encode(t or "") + end for t in texts]
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // tokenizer.kind.itemsize
            yield pd.DataFrame({"ids": ids, "n": counts, "before": total + np.cumsum(counts) - counts})
            total += int(counts.sum())

    return encode.asNondeterministic()(text)


def _cut(length: int, width: int) -> Column:
    @F.pandas_udf(PIECES)
    def cut(ids: pd.Series, first: pd.Series) -> pd.Series:
        out = []
        for data, at in zip(ids, first):
            tokens = np.frombuffer(data, f"<u{width}").astype("<u4")
            edges = [at, *range(at - at % length + length, at + len(tokens), length), at + len(tokens)]
            out.append([{"start": a - at, "length": b - a, "sequence_id": a // length, "offset": a % length, "ids": tokens[a - at: b - at].tobytes()}
                        for a, b in zip(edges, edges[1:])])
        return pd.Series(out)

    return cut("ids", "first")


def pack_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    ``vocabulary`` is the path of a byte-level BPE vocabulary as ranks, one
    base64 token and its rank a line, readable on every executor. Each document
    is its text's ids and ``end_id``, so a null or empty text is one token.
    A row has the document's id, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated
    rows are packed each for itself. Other columns are left out.
    """
    bounded_batches(docs.sparkSession)
    tokens = checkpointed(docs.select(F.col(id_col).alias("id"), _tokens(F.col(text_col), vocabulary, end_id).alias("t"))
                          .select("id", "t.*", F.spark_partition_id().alias("part")))
    totals = tokens.groupBy("part").agg(F.sum("n").alias("n"), F.max(F.length("ids") / F.col("n")).alias("width")).orderBy("part").collect()
    firsts = zip((t.part for t in totals), accumulate([0, *(t.n for t in totals)]))
    offsets = docs.sparkSession.createDataFrame(list(firsts), "part int, base long")
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("first", F.col("base") + F.col("before"))
    pieces = placed.select("id", "n", F.explode(_cut(length, int(totals[0].width) if totals else 2)).alias("piece"))
    return pieces.select(F.col("id").alias(id_col), "piece.start", "piece.length", "piece.ids", F.col("n").alias("doc_tokens"),
                         "piece.sequence_id", "piece.offset")


def run_sequence_packing(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each part of each document lies, with a checksum of its token ids."""
    packed = pack_sequences(read_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
