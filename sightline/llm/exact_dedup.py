"""Exact deduplication of a stream of documents.

Keyed streaming state on disk remembers, for every digest of a normalised
text and without expiry: the smallest document id, where its bytes are stored
and how many documents had it.  Documents arriving later meet the same state,
so a corpus can grow without being compared anew.  A digest seen twice is only
a hint: the full texts of such documents are compared before any is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import SPACES, pick_rows, staged, text_or_empty
from sightline.session import scratch_path

# State lives in RocksDB.  Its log files are not allocated ahead: each partition
# has its own, and a few megabytes each would outweigh the digests.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(column: str = "text") -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(column), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember(arrivals: DataFrame, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Feed stored arrivals (digest, doc_id, file) to the state under ``folder`` and return the state.

    A second call with the same folder continues from where the first ended,
    reading only new files of the same path.  The result has one row per
    digest: digest, first_id, file and n_docs.
    """
    spark = arrivals.sparkSession
    path = arrivals.inputFiles()[0].rsplit("/", 1)[0]
    stream = spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    # A missing id is never the smallest while another row has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file"))
    known = stream.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n_docs"))
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        query = (
            known.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", folder).trigger(availableNow=True).start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    state = spark.read.format("statestore").load(folder)
    first, count = state.schema["value"].dataType.names
    return state.select(
        F.col("key.digest").alias("digest"),
        F.col("value").getField(first)["doc_id"].alias("first_id"),
        F.col("value").getField(first)["file"].alias("file"),
        F.col("value").getField(count).alias("n_docs"),
    )


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Of equal texts the smallest id stays, a null one only if no other row has
    the text; rows that repeat an id and text share their decision.  Null texts equal empty ones.  Texts count as equal only if all
    their bytes are, whatever ``digest`` says.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = normalised()
    own = digest(text)
    arrivals = staged(
        docs.select("doc_id", own.alias("digest"), sha256(text).alias("text_sha256"), F.input_file_name().alias("file")), "arrivals"
    )
    if arrivals.isEmpty():
        return docs.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.lit("").alias("text_sha256"))
    known = staged(remember(arrivals, scratch_path(spark, "seen-digests")), "known-digests")

    # Hits: documents whose digest another one has.  Their texts are grouped as
    # they are; copies within a task collapse before the shuffle.
    hits = arrivals.join(known.where("n_docs > 1").select("digest"), "digest", "left_semi").select("doc_id").distinct()
    texts = (
        docs.join(hits, "doc_id", "left_semi").select("doc_id", own.alias("digest"), text.alias("full"))
        .groupBy("digest", "full").agg(F.min("doc_id").alias("text_first"), F.count(F.lit(1)).alias("text_docs"))
    )
    compared = staged(texts.select("digest", "text_first", "text_docs", F.sha2("full", 512).alias("text_key")), "compared-texts")
    clashes = compared.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    found = arrivals.join(known.select("digest", "first_id", "n_docs"), "digest")
    if clashes.isEmpty():
        return _decided(found)
    # Different texts under one digest: these documents go by their text.
    clashing = arrivals.join(clashes, "digest", "left_semi").select("doc_id").distinct()
    by_text = docs.join(clashing, "doc_id", "left_semi").select(
        "doc_id", own.alias("digest"), sha256(text).alias("text_sha256"), F.sha2(text, 512).alias("text_key")
    ).join(compared, ["digest", "text_key"]).withColumnsRenamed({"text_first": "first_id", "text_docs": "n_docs"})
    return _decided(found.join(clashes, "digest", "left_anti")).unionByName(_decided(by_text))


def _decided(found: DataFrame) -> DataFrame:
    return found.select(
        "doc_id",
        F.col("first_id").alias("keep_id"),
        F.col("n_docs").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text: one with the smallest id."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("text"))
    return pick_rows(docs, normalised(), find_copies(docs).where("kept").select(key.alias("row_key")))
