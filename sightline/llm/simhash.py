"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly, in tiles: a tile holds the fingerprints
with the same number of ones in each of their four 16-bit quarters.  Two
fingerprints within the radius cannot differ by more ones than the radius, so
tile pairs further apart are skipped; the others are compared by exclusive-or
and bit counts.  Each comparison returns a few links that connect what it
found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import pick_rows, row_key, staged, text_or_empty
from sightline.operators.graph import connected_components
from sightline.session import ship_package

HASH_SEED = 42
BITS = np.arange(64, dtype=np.uint64)


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit-wise majority of the hashes of all word shingles; 0 without words.

    ASCII letters are lower-cased; shorter texts are one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):  # a bounded piece of a long text at a time
        hashes = [digest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, min(n, start + 65536))]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(((2 * ones > n).astype(np.uint64) << BITS).sum(dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the fingerprint of each text as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def _neighbour_steps(radius: int) -> list[tuple[int, ...]]:
    """Steps between tiles that may hold links, one of each opposite pair: quarters' counts differ by ``radius`` in all."""
    steps = product(range(-radius, radius + 1), repeat=4)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]


def _tile(value: Column) -> Column:
    """Counts of ones in the four quarters, as one number in base 32."""
    counts = [F.bit_count(F.shiftrightunsigned(value, 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)]
    return sum((c * 32**q for q, c in enumerate(counts)), F.lit(0)).cast("long")


def link_block(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``left`` and ``right`` that lie within ``radius`` of each other, as two arrays.

    Every group connected by such pairs comes back as links from its members to one of them.
    """
    values = np.concatenate([left, right])
    root = np.arange(len(values))
    width = max(1, 4_000_000 // max(1, len(right)))
    for start in range(0, len(left), width):
        near = np.bitwise_count(left[start : start + width, None] ^ right[None, :]) <= radius
        a, b = np.nonzero(near)
        a, b = a + start, b + len(left)
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            if not open_.any():
                break
            a, b = a[open_], b[open_]
            np.minimum.at(root, high[open_], low[open_])
            while (root != root[root]).any():
                root = root[root]
    child = np.nonzero(root != np.arange(len(values)))[0]
    return values[child], values[root[child]]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``radius`` bits."""
    ship_package(prints.sparkSession)
    tiled = prints.select("fingerprint").distinct().withColumn("tile", _tile(F.col("fingerprint")))
    steps = [sum(n * 32**q for q, n in enumerate(step)) for step in _neighbour_steps(radius)]
    # A tile's rows stay with it and visit half of its neighbours; the other half visits it.
    visits = tiled.select("fingerprint", "tile", F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step")).select(
        (F.col("tile") + F.col("step")).alias("tile"), (F.col("step") != 0).alias("guest"), "fingerprint"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, own = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            tiles, guest = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            values = batch.column(2).to_numpy().view(np.uint64)
            # Runs of one tile's own rows or guests; own rows come first.
            starts = np.flatnonzero(np.r_[True, (tiles[1:] != tiles[:-1]) | (guest[1:] != guest[:-1])])
            for start, end in zip(starts, [*starts[1:], len(values)]):
                some = values[start:end]
                if tiles[start] != tile:
                    tile, own = tiles[start], np.zeros(0, dtype=np.uint64)
                if not guest[start]:
                    own = np.concatenate([own, some])
                if len(own):
                    a, b = link_block(some, own, radius)
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return visits.repartition("tile").sortWithinPartitions("tile", "guest").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest id that links of at most ``radius`` bits reach.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows share their fingerprint, so they land in one component.
    Other columns of ``docs`` are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words), "simhash")
    # Equal fingerprints count once, however many documents share them.
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_links(prints, radius))
    classes = firsts.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("class_print"), F.coalesce("component", "fingerprint").alias("component"), "first_id"
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = classes.join(smallest, "component").select("class_print", "component_id")
    return prints.join(known, F.col("fingerprint") == F.col("class_print")).select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component is kept: the one with the smallest id."""
    # With the text in their key, rows without an id are documents of their own.
    keyed = docs.select(row_key(text_or_empty()).alias("doc_id"), "text")
    kept = near_duplicates(keyed, shingle_words, radius).where("doc_id = component_id")
    return pick_rows(docs, text_or_empty(), kept.select(F.col("doc_id").alias("row_key")))
