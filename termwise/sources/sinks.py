"""Writing results so that readers only ever see whole versions.

A published table keeps its versions in ``<table>/_versions/v=<number>``. Spark
writes a version into a staging folder, and one rename gives it its name; the
highest number is the current one. No version is ever changed, moved or deleted,
so there is no moment without a complete table, whenever a job is stopped, and
readers that have opened a version can finish with it.

Spark's readers skip folders whose names start with an underscore, so reading the
table's own folder fails instead of adding its versions up. Readers open
:func:`current_version`, or a view that :func:`publish_view` points to it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "termwise.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables: ``termwise.output.dir`` if set, else a folder
    inside the cluster's shared ``spark.checkpoint.dir``. A local-mode session
    with neither (one machine, so its disk is shared by every task) gets a
    fresh scratch folder, remembered in the session."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/termwise-output"
    if spark.sparkContext.master.startswith("local"):
        scratch = tempfile.mkdtemp(prefix="termwise-")
        spark.conf.set(OUTPUT_DIR_CONF, scratch)
        return scratch
    raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder.

    The folder is the one ``spark.checkpoint.dir`` names, which every executor
    can read, so a lost executor costs nothing that was finished. Only a
    local-mode session without that setting gets a scratch folder of its own.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoint-"))
    return df.checkpoint()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of the entries ``<prefix><n>`` right under ``folder``, in order."""
    fs, path, _ = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))


def commit_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Give the finished folder ``staged`` its final name, which must be new."""
    fs, final_p, jvm = _fs(spark, final)
    fs.mkdirs(final_p.getParent())
    if fs.exists(final_p) or not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), final_p):
        raise OSError(f"could not publish {final}")


def write_once(df: DataFrame, final: str) -> None:
    """Write the folder ``final`` unless it is there already.

    ``df`` is read in either case: a stream that repeats a batch has to go
    through its rows to bring its state up to date."""
    if path_exists(df.sparkSession, final):
        df.write.format("noop").mode("overwrite").save()
        return
    staged = f"{_parent(final)}/_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staged)
    commit_folder(df.sparkSession, staged, final)


def version_path(table: str, number: int) -> str:
    """Where version ``number`` of a published table lies."""
    return f"{table.rstrip('/')}/_versions/v={number}"


def _version_numbers(spark: SparkSession, table: str) -> list[int]:
    return child_numbers(spark, _parent(version_path(table, 0)), "v=")


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the table's highest version; None before the first."""
    versions = _version_numbers(spark, table)
    return version_path(table, versions[-1]) if versions else None


def next_version(spark: SparkSession, table: str) -> str:
    """Folder that the table's next version will have."""
    return version_path(table, max(_version_numbers(spark, table), default=0) + 1)


def superseded_versions(spark: SparkSession, table: str, keep: int = 1) -> list[str]:
    """Folders of all but the ``keep`` highest versions, which readers no longer open anew.

    The library deletes no published data; whoever runs it can delete these once
    no running job reads them."""
    return [version_path(table, v) for v in _version_numbers(spark, table)[: -max(keep, 1)]]


def write_atomically(df: DataFrame, table: str) -> str:
    """Publish ``df`` as the next version of ``table`` and return that version's folder."""
    final = next_version(df.sparkSession, table)
    write_once(df, final)
    return final


def publish_bucketed(df: DataFrame, view: str, folder: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a catalog table bucketed and sorted by ``key`` under ``folder``,
    point the catalog view ``view`` to it, and return it as read back.

    Joins and aggregates by ``key`` over the view need no shuffle. Each call makes
    a table of its own, which is in the catalog only once it is complete. The
    number of buckets defaults to the session's shuffle partitions; every bucket
    is one file."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{view}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", f"{folder.rstrip('/')}/_builds/{name}").saveAsTable(name))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {name}")
    return spark.table(view)


def publish_view(spark: SparkSession, name: str, version: str) -> None:
    """Point the catalog view ``name`` to a published version, in one step for its readers."""
    path = version.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
