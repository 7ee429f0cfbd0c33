"""Removal of passages that occur more than once anywhere in a corpus.

Two equal passages of ``min_length`` bytes have the same 32-byte piece with
the smallest hash, so that piece says which passages can be equal.  Passages
around one piece are brought together, equal surroundings once, and compared
through their Burrows-Wheeler transform: intervals of suffixes with a common
prefix are extended backwards, all intervals of one prefix length before the
next length, until the prefixes reach ``min_length``.  Intervals that hold a
single occurrence are dropped on the way.  Where one piece has more surroundings
than a task takes, Spark extends the intervals in the same way, as groups of
equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import staged, text_or_empty
from sightline.session import ship_package

PIECE = 32
# Window starts hashed at a time, and text that one expansion holds.
STARTS = 1 << 19
EXPANSION_BYTES = 1 << 20
# Random but fixed values of a rolling hash; the base is odd, so it has an inverse.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
POSITION_BITS = 20
Rows = Iterator[pa.RecordBatch]


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Hasher:
    """Hashes of any stretch of a piece of data, from one running sum."""

    def __init__(self, longest: int):
        self.up = _powers(BASE, longest + 1)
        self.down = _powers(pow(BASE, -1, 1 << 64), longest + 1)

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def window_groups(data: np.ndarray, ends: np.ndarray, min_length: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring windows with one leading piece: start, count, key of the piece, and hash of all their bytes.

    ``data`` holds texts one after another, ``ends`` where each ends.  No
    window crosses an end.
    """
    width = min_length - PIECE + 1
    mask = np.uint64((1 << POSITION_BITS) - 1)
    for first in range(0, len(data) - min_length + 1, STARTS):
        part = data[first : first + STARTS + min_length - 1]
        hasher.load(part)
        spots = np.arange(len(part) - PIECE + 1)
        pieces = hasher.of(spots, spots + PIECE)
        # The hash in the upper bits decides; of equal ones the last piece.
        lead = mask - (_smallest((pieces & ~mask) | (mask - spots.astype(np.uint64)), width) & mask)
        starts = np.arange(len(lead))
        text_ends = ends[np.searchsorted(ends, starts + first, side="right")] - first
        starts = starts[starts + min_length <= text_ends]
        if not len(starts):
            continue
        lead = lead[starts].astype(np.int64)
        begin = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
        count = np.diff(np.r_[begin, len(starts)])
        start = starts[begin]
        yield start + first, count, _mix(pieces[lead[begin]] + np.uint64(1)), hasher.of(start, start + count + min_length - 1)


def _numbered(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct ones."""
    return np.unique(values, return_inverse=True)[1].astype(np.int32)


def repeated_windows(texts: list[bytes], weights: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``min_length`` bytes that occur twice or more: their text's number and their start in it.

    Suffixes stand in the order of their first bytes; what precedes each (up
    to 32 bytes at a time) is the transform.  Ordering by it gives the order of the
    longer suffixes, and cuts each interval into those of longer prefixes.
    """
    sizes = np.fromiter(map(len, texts), np.int32, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    symbols = np.zeros(len(data) - 8, dtype=np.uint64)
    for i in range(8):
        symbols |= data[i : len(data) - 8 + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    counts = np.maximum(sizes - min_length + 1, 0)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    begins = np.cumsum(sizes, dtype=np.int32) - sizes
    # Suffixes from which a whole window can still be reached, at the window's last bytes.
    odd = min_length % 8
    place = np.arange(len(owner), dtype=np.int32) + np.repeat(begins - np.cumsum(counts, dtype=np.int32) + counts, counts) + np.int32(min_length - odd)
    interval, weights = np.zeros(len(owner), dtype=np.int32), np.asarray(weights)
    if odd:
        interval = _numbered(symbols[np.minimum(place, len(symbols) - 1)] >> np.uint64(64 - 8 * odd))
    n_intervals = int(interval.max(initial=0)) + 1
    # Symbols of 8 bytes and, joined from these, of 16 and 32: fewer, longer steps.
    ranks, width = _numbered(symbols), 8
    del symbols
    steps = [8] * (min_length % 16 // 8) + [16] * (min_length % 32 // 16) + [32] * (min_length // 32)
    for step in steps:
        if step != width:
            for width in (16, 32) if step == 32 and width == 8 else (step,):
                after = ranks[np.minimum(np.arange(len(ranks), dtype=np.int32) + width // 2, len(ranks) - 1)]
                ranks = _numbered(ranks.astype(np.int64) * (len(ranks) + 1) + after)
        place = place - np.int32(step)
        key = ranks[place].astype(np.int64) * n_intervals + interval
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        held_sizes = np.diff(np.r_[first, len(key)])
        # Only intervals with more than one occurrence can hold a repeat.
        held = np.add.reduceat(weights[owner[order]], first) > 1 if len(first) else np.zeros(0, bool)
        order = order[np.repeat(held, held_sizes)]
        n_intervals = int(held.sum())
        interval = np.repeat(np.arange(n_intervals, dtype=np.int32), held_sizes[held])
        place, owner = place[order], owner[order]
    return owner, place - begins[owner]


def _runs(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first start and count of each run of neighbouring starts."""
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    begin = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)][: len(owner)])
    return owner[begin], start[begin], np.diff(np.r_[begin, len(owner)])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _groups(docs: DataFrame, min_length: int) -> DataFrame:
    """doc_id, text_hash, start, count, key and content of all groups of windows of all texts."""
    def find(batches: Rows) -> Rows:
        hasher = Hasher(STARTS + min_length)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            ends = np.cumsum(sizes)
            data = np.frombuffer(b"".join(texts), np.uint8)
            for start, count, key, content in window_groups(data, ends, min_length, hasher):
                row = np.searchsorted(ends, start, side="right")
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(pa.array(row)) for i in (0, 1)), pa.array((start - (ends - sizes)[row]).astype(np.int32)), pa.array(count.astype(np.int16)), _signed(key), _signed(content)],
                    ["doc_id", "text_hash", "start", "windows", "key", "content"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, text_hash long, start int, windows smallint, key long, content long")


def _expanded(groups: DataFrame, min_length: int) -> DataFrame:
    """key, content, first and count of the runs of repeated windows within each group."""
    def expand(batches: Rows) -> Rows:
        def settle(rows: pa.Table) -> Rows:
            owner, start = repeated_windows(rows["bytes"].to_pylist(), rows["copies"].to_numpy(), min_length)
            owner, start, count = _runs(owner, start)
            if len(owner):
                found = rows.select(["key", "content"]).take(pa.array(owner)).combine_chunks()
                yield from found.append_column("first", pa.array(start.astype(np.int32))).append_column("count", pa.array(count.astype(np.int32))).to_batches()

        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([*held, *([] if batch is None else [batch])]) if held or batch is not None else None
            if not rows:
                continue
            # Rows of one key stay together: the last key's wait for the next batch.
            keys = rows["key"].to_numpy()
            ends = np.r_[np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)] if batch is None else []].astype(int)
            sizes, done = np.cumsum(pc.binary_length(rows["bytes"]).to_numpy()), 0
            while done < (ends[-1] if len(ends) else 0):
                before = sizes[done - 1] if done else 0
                fitting = ends[(ends > done) & (sizes[ends - 1] <= before + EXPANSION_BYTES)]
                end = int(fitting[-1] if len(fitting) else ends[ends > done][0])
                yield from settle(rows.slice(done, end - done))
                done = end
            held = rows.slice(done).to_batches()

    ordered = groups.select("key", "content", "copies", "bytes").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(expand, "key long, content long, first int, count int")


def repeated_passages(docs: DataFrame, min_length: int = 200, crowd: int = 10_000) -> DataFrame:
    """Stretches of bytes to remove: doc_id, text_hash, first byte and end of each, overlaps included.

    ``docs`` holds doc_id, text_hash and bytes.  A piece that stands in more
    than ``crowd`` different surroundings would be too much for one task; the
    intervals of its windows are extended by Spark, spread by their contents.
    """
    found = staged(_groups(docs, min_length), "window-groups")
    # Stored, so that the join below deals rows out by itself and a frequent key's rows can be split.
    shared = staged(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared-keys")
    found = staged(found.join(shared, "key", "left_semi"), "shared-groups")
    # Copies of the same surroundings are read from one of their documents.
    kinds = found.groupBy("key", "content").agg(F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("at"), F.count(F.lit(1)).alias("copies"))
    crowds = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("n_kinds"))
    kinds = kinds.join(crowds, "key").select("key", "content", "copies", "at.*", (F.col("n_kinds") > crowd).alias("crowded"))
    wanted = kinds.groupBy(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash")).agg(F.collect_list(F.struct("key", "content", "copies", "start", "windows", "crowded")).alias("groups"))
    last = (F.col("g.windows") + min_length - 1).cast("int")
    read = staged(
        docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash")))
        .select("bytes", F.explode("groups").alias("g"))
        .select("g.key", "g.content", "g.copies", "g.crowded", F.substring("bytes", F.col("g.start") + 1, last).alias("bytes")),
        "surroundings",
    )
    repeated = _expanded(read.where("not crowded"), min_length).unionByName(_extended(read.where("crowded"), min_length))
    return found.join(repeated, ["key", "content"]).select(
        "doc_id", "text_hash", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("first") + F.col("count") + min_length - 1).alias("end")
    )


def _extended(groups: DataFrame, min_length: int) -> DataFrame:
    """As ``_expanded``, for pieces with very many surroundings: an interval is all windows that end in the same bytes."""
    first = F.explode(F.sequence(F.lit(0), F.length("bytes") - min_length)).alias("first")
    lengths = [min_length // 2, min_length]
    suffixes = [F.md5(F.substring(F.col("bytes"), F.col("first") + 1 + min_length - n, F.lit(n))).alias(f"last_{n}") for n in lengths]
    windows = groups.select("key", "content", "copies", "bytes", first).select("key", "content", "copies", "first", *suffixes)
    for n in lengths:
        held = windows.groupBy(f"last_{n}").agg(F.sum("copies").alias("n")).where("n > 1")
        windows = windows.join(held, f"last_{n}", "left_semi")
    return windows.select("key", "content", "first", F.lit(1).alias("count"))


def cut_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Every document without the bytes that lie in a repeated passage of ``min_length`` bytes.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and
    kept (the remaining bytes).  Repeats count within a document too, and are
    judged on the texts as given.  Null texts are empty.  Rows may lack an id
    or share one: every row counts and is cut by itself.  Other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), F.encode(text_or_empty(), "UTF-8").alias("bytes"))
    cuts = repeated_passages(texts, min_length).withColumnsRenamed({"doc_id": "cut_id", "text_hash": "cut_hash"})
    stretches = cuts.groupBy("cut_id", "cut_hash").agg(F.collect_set(F.struct("first", "end")).alias("stretches"))

    def cut(batches: Rows) -> Rows:
        for batch in batches:
            out = []
            for doc, data, found in zip(*(column.to_pylist() for column in batch.columns)):
                kept, done, removed, spans = [], 0, 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in found or ()):
                    if first > done or not spans:
                        spans += 1
                        kept.append(data[done:first])
                    removed += max(0, end - max(first, done))
                    done = max(done, end)
                kept.append(data[done:])
                out.append((doc, len(data), removed, spans, b"".join(kept)))
            types = [batch.schema.field(0).type, *[pa.int64()] * 3, pa.binary()]
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    same_row = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash"))
    return texts.join(stretches, same_row, "left").select("doc_id", "bytes", "stretches").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
