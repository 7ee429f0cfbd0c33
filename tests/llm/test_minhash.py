"""Near duplicates by shingle sets against a comparison of all pairs, on invented texts."""

import random

import brute
import numpy as np
import pytest

from sightline.llm import minhash

TABLE = "doc_id long, text string, component string, node string, key string"


def brute_groups(texts, size=5, percent=85):
    """Per id: set size and the smallest id reachable."""
    sets = {}
    for doc, text in texts.items():
        words = brute.spaced_words(brute.ascii_lower(text or ""))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in texts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "a b c", "a b  c", "a b c d"]
    for family in range(12):
        words = rng.choices(vocabulary, k=rng.choice([8, 40, 150, 600]))
        for _ in range(rng.choice([1, 4, 30])):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("signatures, shingles", [(2000, 500_000), (5, 3000)])
def test_groups(spark, texts, signatures, shingles, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SIGNATURES", signatures)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", shingles)
    docs = spark.createDataFrame([(k, v, "9", None, "z") for k, v in texts.items()], TABLE).repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(docs, percent=85).collect()}
    want = brute_groups(texts)
    assert got == {k: (n, component, k == component) for k, (n, component) in want.items()}
    assert 12 < len({component for _, component in want.values()}) < len(texts)


def test_signatures_within_reach_share_a_key(spark):
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 16, minhash.N_HASHES).astype("<u2")
    others = []
    for _ in range(200):
        two = one.copy()
        two[rng.choice(minhash.N_HASHES, minhash.REACH, replace=False)] += 1
        others.append(two)
    # Differences spread evenly over the chunks leave the fewest keys.
    others.append(one + (np.arange(minhash.N_HASHES) % minhash.CHUNK < 2).astype("<u2") * (np.arange(minhash.N_HASHES) > 0))
    rows = [(i, values.tobytes()) for i, values in enumerate([one, *others])]
    keys = {r[0]: set(r[1:]) for r in spark.createDataFrame(rows, "node long, signature binary").select("node", *minhash.chunk_keys()).collect()}
    assert all(keys[0] & keys[i] for i in keys)


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (4, "A b c d e f"), (4, "a b c d e f"), (None, "x y"), (None, ""), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 1, None, True), (None, 0, None, True), (7, 0, 7, True)], key=str)
    assert minhash.near_duplicates(docs.where("false")).collect() == []
