"""Writing tables: day partitions, sort order within files, exports, idempotent batches.

Tables are written partitioned by day and sorted within each file by their
key, so readers prune partitions by date and skip row groups by Parquet
min/max statistics on the key columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    sort_by=("channel_id", "session_id", "ts"),
    day_from: str | None = "ts",
    mode: str = "errorifexists",
) -> None:
    """Store rows partitioned by ``day`` (derived from ``day_from``) and sorted within files.

    Rows are first brought together by day and the leading sort key, so each
    task writes whole runs of a day's sessions rather than a sliver of every
    partition.  Rebalancing splits what is too large for one task, such as a
    busy channel's day, and merges what is small.
    """
    out = df
    partition_cols = []
    if day_from is not None:
        if "day" not in out.columns:
            out = out.withColumn("day", F.to_date(day_from))
        partition_cols = ["day"]
    lead = [c for c in sort_by[:1] if c in out.columns]
    out = out.hint("rebalance", *partition_cols, *lead) if partition_cols + lead else out
    sort_cols = [c for c in sort_by if c in out.columns]
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    writer = out.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def write_decisions(decisions: DataFrame, decisions_path: str, audit_path: str) -> None:
    """Store decisions as a day-partitioned table and the same rows as JSON audit records."""
    decisions = decisions.persist()
    write_table(decisions, decisions_path, sort_by=("channel_id", "session_id", "ts"), day_from="ts")
    audit = decisions.select(F.to_json(F.struct(*[F.col(c) for c in decisions.columns])).alias("value"))
    audit.write.mode("errorifexists").text(audit_path)
    decisions.unpersist()


def export_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Export rows as JSON lines, CSV (nested columns as JSON text) or Parquet."""
    fmt = fmt.lower()
    if fmt == "csv":
        flat = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name)
                if f.dataType.typeName() in ("array", "map", "struct")
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
        flat.write.mode(mode).option("header", True).csv(path)
    elif fmt == "json":
        df.write.mode(mode).json(path)
    elif fmt == "parquet":
        df.write.mode(mode).parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch attempt into its own new folder and return it.

    Nothing is overwritten: a micro-batch replayed after a failure writes a
    second attempt folder, and readers take one committed attempt per batch.
    """
    target = f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(target)
    return target


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dir(spark, path: str) -> None:
    """Make the folder ``path`` unless it exists."""
    fs, root = _fs(spark, path)
    fs.mkdirs(root)


def list_dirs(spark, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]


def committed_batches(spark, path: str) -> list[str]:
    """One committed attempt folder (holding ``_SUCCESS``) per batch id, oldest attempt first."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch_id=")):
            continue
        attempts = sorted(
            (a for a in fs.listStatus(batch.getPath()) if a.isDirectory()),
            key=lambda a: (a.getModificationTime(), a.getPath().getName()),
        )
        for a in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")):
                out.append(a.getPath().toString())
                break
    return out
