"""Reading the stored tables.

Each table is one Parquet dataset under a folder; the folder is always an
argument.  Reads are lazy, so filters and column selections made by the jobs
reach the Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "cdn_requests",
    "event_feed",
    "player_beacons",
    "chat_log",
    "challenge_results",
    "decision_log",
    "enforcement_log",
    "session_reviews",
    "ip_ranges",
    "api_access_lines",
    "erasure_requests",
    "score_requests",
)


def table_path(folder: str, name: str) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.exists(path) or "://" in folder:
        return path
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table by name."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).cdn_requests``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
