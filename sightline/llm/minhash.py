"""Near-duplicate documents by MinHash signatures and their full sets of word shingles.

A signature has one 16-bit value for each of ``N_HASHES`` hash functions; two
sets agree in a value with the probability of their similarity.  Signatures are
joined by the number of values in which they differ: cut into chunks of
``CHUNK`` values, any two that differ in at most ``REACH`` values have a chunk
with at most ``CHUNK_ERRORS`` differences.  Every way to leave out that many
values of a chunk gives a key, so such pairs share a key for certain.  Sets
with a similarity of 0.85 lie beyond the reach once in about 10^8 pairs.

Groups joined in this way are then settled on their full sets.  Documents with
equal sets count once, and links within a group are returned as trees, never as
all pairs.  Groups too large for one task are cut into blocks, and each pair of
blocks is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import staged, text_or_empty
from sightline.operators.graph import connected_components
from sightline.session import ship_package

N_HASHES, CHUNK, CHUNK_ERRORS = 48, 4, 1
REACH = N_HASHES // CHUNK * (CHUNK_ERRORS + 1) - 1
FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = np.random.default_rng(12).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIXER = np.uint64(0x9E3779B97F4A7C15)
# What one task holds of a group: signatures, and shingles of full sets.
BLOCK_SIGNATURES = 2_000
BLOCK_SHINGLES = 500_000
Rows = Iterator[pa.RecordBatch]


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; shorter texts are one shingle."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    whole = np.zeros(n, dtype=np.uint64)
    for place in range(min(size, len(words))):
        whole += hashes[place : place + n] * PLACES[place % len(PLACES)]
    return np.unique((whole ^ (whole >> np.uint64(29))) * MIXER)


def signature(shingles: np.ndarray) -> bytes:
    """The least value of every hash function over all shingles, cut to 16 bits each."""
    least = np.full(N_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * FACTORS).min(axis=0), out=least)
    return (least * MIXER >> np.uint64(48)).astype("<u2").tobytes()


def signatures(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and signature; the last two are null without words."""
    ship_package(docs.sparkSession)

    def compute(batches: Rows) -> Rows:
        for batch in batches:
            sizes, keys, found = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                found.append(signature(shingles) if len(shingles) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(compute, f"doc_id {kind}, n_shingles long, set_key binary, signature binary")


def chunk_keys() -> list[Column]:
    """One key for each chunk and each choice of the values that may differ in it."""
    keys = []
    for first in range(0, N_HASHES, CHUNK):
        for kept in combinations(range(first, first + CHUNK), CHUNK - CHUNK_ERRORS):
            keys.append(F.xxhash64(F.lit(len(keys)), *[F.substring("signature", 2 * value + 1, 2) for value in kept]))
    return keys


def _trees(one: np.ndarray, two: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of ``n`` members to the first of its group, where the given links connect them."""
    root = np.arange(n)
    while len(one):
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        apart = low != high
        one, two = one[apart], two[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(n))
    return child, root[child]


def _blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deals each group's members into ``blocks`` blocks and names the pairs of blocks to compare: lower and upper."""
    dealt = members.withColumn("blocks", blocks.cast("long")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = paired.withColumn("lower", F.least("block", "other")).withColumn("upper", F.greatest("block", "other")).drop("blocks", "other")
    return pairs.repartition(group, "lower", "upper").sortWithinPartitions(group, "lower", "upper")


def _whole_groups(batches: Rows, least_rows: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, told apart by their first three columns, and where each group begins."""
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(max(len(rows) - 1, 0), dtype=bool)
        for column in rows.columns[:3]:
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        return rows, np.flatnonzero(np.r_[True, new])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least_rows:
            rows, begins = table()
            if begins[-1]:
                yield rows.slice(0, begins[-1]), begins[:-1]
                held = rows.slice(begins[-1]).to_batches()
    if held and sum(map(len, held)):
        yield table()


def signature_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all signatures within ``REACH`` differing values; ``sets`` has node and signature."""
    keyed = sets.select("node", F.explode(F.array(*chunk_keys())).alias("key"))
    shared = staged(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared-keys")
    holders = keyed.join(shared, "key").join(sets.select("node", "signature"), "node")
    dealt = _blocks(holders, "key", F.ceil(F.col("holders") / BLOCK_SIGNATURES))

    def compare(batches: Rows) -> Rows:
        for rows, begins in _whole_groups(batches, 1 << 15):
            group = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(rows)]))
            values = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(-1, N_HASHES)
            ones, twos, at, back = [], [], np.arange(len(rows)), 0
            while True:
                # Every member meets the one that stands ``back`` places before it, if that is in its group.
                back += 1
                at = at[at >= back]
                at = at[group[at] == group[at - back]]
                if not len(at):
                    break
                near = at[np.count_nonzero(values[at] != values[at - back], axis=1) <= REACH]
                ones.append(near)
                twos.append(near - back)
            if ones:
                # The same document stands in many groups; it is one node here.
                number = rows["node"].combine_chunks().dictionary_encode()
                names, number = number.dictionary, number.indices.to_numpy()
                child, root = _trees(number[np.concatenate(ones)], number[np.concatenate(twos)], len(names))
                if len(child):
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(child)), names.take(pa.array(root))], ["a", "b"])

    kind = sets.schema["node"].dataType.simpleString()
    return dealt.select("key", "lower", "upper", "node", "signature").mapInArrow(compare, f"a {kind}, b {kind}")


def similar_sets(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets whose common part is at least ``percent`` of their union.

    If there are two blocks, only sets of different blocks are compared.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    marked = np.zeros(sizes.sum(), dtype=bool)
    root, cross = np.arange(n), len(np.unique(blocks)) > 1
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        possible = (root[rest] != root[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
        if cross:
            possible &= blocks[rest] != blocks[i]
        rest = rest[possible]
        if not len(rest):
            continue
        marked[numbers[i]] = True
        begins = np.cumsum(sizes[rest]) - sizes[rest]
        common = np.add.reduceat(marked[np.concatenate([numbers[j] for j in rest])], begins, dtype=np.int64)
        marked[numbers[i]] = False
        linked = rest[100 * common >= percent * (sizes[rest] + sizes[i] - common)]
        if len(linked):
            met = np.r_[root[linked], root[i]]
            root[np.isin(root, met)] = met.min()
    child = np.flatnonzero(root != np.arange(n))
    return child, root[child]


def set_links(texts: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts of each group, found on their full sets.

    ``texts`` has node and text, ``groups`` node, component and n_shingles.
    """
    sums = groups.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = texts.join(groups.join(sums, "component").select("node", "component", "total"), "node")
    dealt = _blocks(members, "component", F.ceil(F.col("total") / BLOCK_SHINGLES))

    def settle(batches: Rows) -> Rows:
        for rows, begins in _whole_groups(batches):
            for begin, end in zip(begins, [*begins[1:], len(rows)]):
                some = rows.slice(begin, end - begin)
                sets = [shingle_set(text, shingle_words) for text in some["text"].to_pylist()]
                child, root = similar_sets(sets, some["block"].to_numpy(), percent)
                if len(child):
                    names = some["node"].combine_chunks()
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(child)), names.take(pa.array(root))], ["a", "b"])

    kind = texts.schema["node"].dataType.simpleString()
    return dealt.select("component", "lower", "upper", "node", "block", "text").mapInArrow(settle, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row.

    Documents are linked if their sets of word shingles (ASCII letters in lower
    case) have at least ``percent`` of their union in common; component_id is
    the smallest id that links reach, and its document is kept.  Texts without
    words, null ones too, are linked with nothing.  Repeated rows are all
    returned.  Rows without an id take the component of documents with the same
    set; where there is none, component_id is null and they are kept.  Other
    columns are ignored.
    """
    found = staged(signatures(docs, shingle_words), "signatures")
    firsts = found.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles")
    )
    sets = staged(firsts.where("node is not null"), "distinct-sets")
    near = staged(connected_components(signature_links(sets)), "near-signatures")
    groups = near.join(sets.select("node", "n_shingles"), "node")
    texts = docs.select(F.col("doc_id").alias("node"), text_or_empty().alias("text"))
    similar = connected_components(set_links(texts, groups, shingle_words, percent))
    classes = sets.join(similar, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return found.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.col("component").isNull()).alias("kept"),
    )
