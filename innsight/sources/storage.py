"""Where jobs write, and how a table is replaced atomically.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (read from
the session). A rewritten table is never overwritten in place: each run writes a new
version folder ``v=<UTC time>-<id>``; Spark's commit protocol writes ``_SUCCESS`` only after
every task has committed, and readers take the newest committed version. A failed or
concurrent run therefore never exposes a half-written table, and nothing is deleted.

A table kept by month is changed the same way, but its version is a small manifest that names each month's folder: months
that a change doesn't touch keep their files, and the manifest commits all changed months at once.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job derives from the data under ``data_dir``.

    Outputs of different input folders are kept apart by a short digest of the input path.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/innsight/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_version_path(table_dir: str) -> str:
    stamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_dir.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns the version path."""
    path = new_version_path(table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed version folder of a table, or None."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p)
         if s.isDirectory() and s.getPath().getName().startswith("v=")),
        reverse=True,
    )
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a table, or None when there is none."""
    path = latest_version(spark, table_dir)
    return None if path is None else spark.read.parquet(path)


def source_signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at ``path``, as a digest that changes when they do."""
    p, fs = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


@dataclass
class MonthlyTable:
    """What the newest manifest says: each month's folder, and ``notes`` of whoever wrote it."""

    months: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: T.StructType, months: set[str] | None = None) -> DataFrame:
        """Rows of the given months, or of all."""
        paths = [path for month, path in self.months.items() if months is None or month in months]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def month_of(day: str) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def monthly_table(spark: SparkSession, table_dir: str) -> MonthlyTable | None:
    manifest = read_latest(spark, f"{table_dir}/manifest")
    if manifest is None:
        return None
    rows = manifest.collect()  # a row for each month and note
    return MonthlyTable(*({r["name"]: r["value"] for r in rows if r["kind"] == kind} for kind in ("month", "note")))


def with_month(df: DataFrame, day: str, gather: bool = True) -> DataFrame:
    """``df`` with the ``month`` of ``day``, by which rows are gathered into few files of even size unless told otherwise."""
    rows = df.withColumn("month", month_of(day))
    return rows.hint("rebalance", "month") if gather else rows


def replace_months(df: DataFrame, day: str, table_dir: str, months: set[str] | None, notes: dict[str, str], gather: bool = True) -> MonthlyTable:
    """Put ``df`` in the place of ``months`` of a table kept by the month of ``day``, or of the whole table.

    To ``gather`` each month's rows sends them all over the network; large tables do without.
    """
    spark = df.sparkSession
    old = monthly_table(spark, table_dir) if months is not None else None
    path = new_version_path(f"{table_dir}/data")
    with_month(df, day, gather).write.mode("errorifexists").partitionBy("month").parquet(path)
    p, fs = _fs(spark, path)
    written = [s.getPath().getName().removeprefix("month=") for s in fs.listStatus(p) if s.isDirectory()]
    kept = {m: folder for m, folder in old.months.items() if m not in months} if old else {}
    table = MonthlyTable(kept | {m: f"{path}/month={m}" for m in written}, notes)
    rows = [("month", *x) for x in table.months.items()] + [("note", *x) for x in notes.items()]
    write_version(spark.createDataFrame(rows, "kind string, name string, value string").coalesce(1), f"{table_dir}/manifest")
    return table
