"""Building blocks of the streaming jobs: feed sources and an append-only
per-batch store for rows or for counts that add up.

Exactly-once across stops and restarts rests on two facts. Structured
Streaming replays a micro-batch with the same batch id (and the state it had
before it) after a failure, and every write here is named after that id and
published with one rename, so a replayed batch finds its output already there.
No batch reads what earlier ones wrote: it stores what it adds, and readers put
the parts together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.sinks import child_numbers, output_root, path_exists, write_once
from ..sources.tables import SCHEMAS


def feed_path(base_dir: str, table: str) -> str:
    """Glob naming one extract file, so the file source watches its folder for it."""
    return f"{base_dir.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


def read_feed(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream with the declared schema (files in arrival order)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def job_folder(spark: SparkSession, job: str, source: str, out_dir: str | None) -> str:
    """Output and checkpoint folder of one streaming job over one source."""
    root = (out_dir or output_root(spark)).rstrip("/")
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{root}/streams/{job}/{tag}"


class BatchStore:
    """Append-only table made of one ``_batches/batch=<id>`` folder per micro-batch.

    Every ``compact_every`` batches, the batches since the last time are joined
    into one segment, ``_segments/upto=<id>``; :meth:`read` opens the segments and
    the batches after the last one. Spark's own readers see neither folder. Each row
    is so rewritten once, however long the feed runs, and a replayed batch leaves
    the same state.

    ``combine`` puts rows of several batches together, such as counts of the same
    key; it is applied to segments and to what readers get, so it must not matter
    in which parts and order the rows come.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, compact_every: int = 50,
                 combine: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.compact_every, self.combine = compact_every, combine

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/_batches/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_once(df.select(*self.schema.fieldNames()), self._batch_path(batch_id))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self._compact(batch_id)

    def _compact(self, upto: int) -> None:
        segment = f"{self.path}/_segments/upto={upto}"
        batches = self._loose_batches(upto - 1, upto)
        if batches and not path_exists(self.spark, segment):
            write_once(self.combine(self._open(batches)), segment)

    def _segments(self, upto: int | None) -> list[int]:
        return [c for c in child_numbers(self.spark, f"{self.path}/_segments", "upto=") if upto is None or c <= upto]

    def _loose_batches(self, segments_upto: int | None, upto: int | None) -> list[str]:
        """Batches after the last segment that ends by ``segments_upto``."""
        after = max(self._segments(segments_upto), default=-1)
        return [self._batch_path(b) for b in child_numbers(self.spark, f"{self.path}/_batches", "batch=")
                if b > after and (upto is None or b <= upto)]

    def _open(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """Rows of all batches, combined; no rows before the first batch."""
        paths = [f"{self.path}/_segments/upto={c}" for c in self._segments(None)] + self._loose_batches(None, None)
        return self.combine(self._open(paths) if paths else self.spark.createDataFrame([], self.schema))


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Process everything currently available, then stop; progress lives in ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
