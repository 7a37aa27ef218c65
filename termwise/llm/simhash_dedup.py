"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within a few bits of each other meet halfway: each one emits
the fingerprints that lie within half the allowed distance, and documents that
emit the same one are linked. For an odd distance one side has to go a bit
further than the other. Fingerprints at an odd distance differ in the parity of
their bits, so only those with an odd number of ones take the longer way.

Everything that meets at one point while at least one side came the short way
is within the allowed distance, so a point's documents are linked to a single
one of them: a group of copies costs rows in proportion to its size, never to
its square. One fingerprint emits each point once, so no point can gather more
than a small share of the rows, however large a group of near copies is.

A fingerprint emits hundreds of points, and most have no neighbour. So only those
emit any that agree with another in three of a few pieces of their bits, as all
neighbours do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwise.llm.shared import bounded_batches, read_table
from termwise.operators.components import connected_components
from termwise.operators.relational import bounded_broadcast
from termwise.sources.sinks import checkpointed

BITS = 64
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash: a bit is set if it is in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = map(slice, starts[at: at + _CHUNK].tolist(), ends[at: at + _CHUNK].tolist())
        digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, spans), repeat(42)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def _masks(max_bits: int) -> tuple[list[int], list[int]]:
    """Bit flips of the short way, and the further ones of the long way.

    Of an odd number of differing bits, more than half lie in the same half of
    the fingerprint; it is enough to go the long way within one half."""
    flip = lambda places: sum(1 << p for p in places)
    short = [flip(c) for n in range(max_bits // 2 + 1) for c in combinations(range(BITS), n)]
    half = BITS // 2
    far = [flip(c) << start for start in (0, half) for c in combinations(range(half), max_bits // 2 + 1)] if max_bits % 2 else []
    return short, far


def _array(masks: list[int]) -> Column:
    signed = (str(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks)
    return F.split(F.lit(",".join(signed)), ",").cast("array<bigint>")


def with_possible_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint that may differ from another in at most ``max_bits`` bits.

    So many bits lie in at most as many of ``max_bits + 3`` pieces, so neighbours agree
    in three pieces. Others seldom do, as three pieces are half of the bits for three
    bits: of a million random fingerprints, one in 200 stays without a neighbour."""
    ends = [BITS * n // (max_bits + 3) for n in range(max_bits + 4)]
    pieces = [(1 << end) - (1 << start) for start, end in pairwise(ends)]
    parts = (prints.select("fingerprint", F.explode(_array([sum(three) for three in combinations(pieces, 3)])).alias("mask"))
             .select("fingerprint", F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")), "mask").alias("part")))
    shared = parts.groupBy("part").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least < most")
    return parts.join(shared, "part", "left_semi").select("fingerprint").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``node``, ``hub``) that join all fingerprints of the column
    ``fingerprint`` that differ in at most ``max_bits`` bits, directly or
    through others that do. ``prints`` holds each fingerprint once."""
    short, far = _masks(max_bits)
    flips = _array(short + far)
    # Each row becomes hundreds: a fixed number of tasks, as a count fitted to the short rows would be far too small.
    # Dealt by the fingerprint itself, rows that an aggregate has dealt so before would stay in the few tasks they are in.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = with_possible_neighbours(prints, max_bits).repartition(tasks, F.xxhash64("fingerprint"))
    own = F.when(F.bit_count("fingerprint") % 2 == 1, flips).otherwise(_array(short)) if far else flips
    # A flip's number takes two bytes in the shuffle, where the fingerprint would take eight; both lead back to it.
    met = (spread.select("fingerprint", F.posexplode(own).alias("number", "flip"))
           .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), "number"))
    first = F.first("number").over(Window.partitionBy("point").orderBy("number"))
    origin = lambda number: F.col("point").bitwiseXOR(F.get(flips, F.col(number)))
    return (met.withColumn("first", first).where((F.col("first") < len(short)) & (F.col("first") < F.col("number")))
            .select(origin("number").alias("node"), origin("first").alias("hub")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (64 bits as a long) and
    ``component_id``, the smallest id that can be reached over links.

    Texts are compared in lower-case words (A-Z only). A text with fewer words
    than a shingle is one shingle; null, empty and blank texts have fingerprint
    zero and are linked like any other. Repeated rows and ids each keep their
    row. Null ids are never the smallest unless a group has no other. Other
    columns are left out, so their names cannot clash.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5")
    bounded_batches(docs.sparkSession)
    prints = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    parts = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    linked = groups.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = linked.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id.

    Of rows that repeat an id and its text, one stays. Rows that share an id
    but not the text go only if none of them is the first of its group. Rows
    without an id stay, as nothing tells them apart."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    ids = found.groupBy(id_col).agg(F.count("*").alias("n"), F.max(F.col(id_col) == F.col("component_id")).alias("first"))
    ids = checkpointed(ids.where("n > 1 or not first"))
    # Few documents are copies; their ids reach the texts, not the other way round, unless they are too many to broadcast.
    rest = docs.join(bounded_broadcast(ids.where("not first").select(id_col)), id_col, "left_anti")
    repeated = bounded_broadcast(ids.where("first").select(id_col))
    once = rest.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return rest.join(repeated, id_col, "left_anti").unionByName(once)


def run_simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as hexadecimal text."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
