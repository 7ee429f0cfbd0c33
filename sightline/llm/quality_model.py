"""Text quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turns, one feature at a time, on binned features;
their sum is one lookup table per feature.  Then the pairs of features that
explain most of what is left get a table each in the same way.  A score is the
sum of one table entry per feature and pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import text_or_empty
from sightline.session import ship_package

FEATURES = (
    "log_words", "mean_word_length", "long_words", "distinct_words", "top_word", "upper_letters", "letters", "digits",
    "punctuation", "symbols", "bars", "exclamations", "full_stops", "commas", "non_ascii", "words_per_line", "repeated_lines",
    "log_longest_word", "capitalised_words", "distinct_triples",
)
#: Byte classes: which bytes each share counts.
CLASSES = {
    "upper_letters": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "punctuation": b".,;:!?'\"()-",
    "symbols": b"#*$%&<>@^~_=+{}[]\\/",
    "bars": b"|",
    "exclamations": b"!",
    "full_stops": b".",
    "commas": b",",
    "non_ascii": bytes(range(128, 256)),
}


def text_features(text: str) -> list[float]:
    """The values of ``FEATURES`` for one text; all defined for an empty one."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = max(1, len(words))
    counts = np.zeros(256)
    for start in range(0, len(data), 1 << 24):
        counts += np.bincount(np.frombuffer(data, np.uint8, min(1 << 24, len(data) - start), start), minlength=256)
    shares = {name: counts[list(members)].sum() / max(1, len(data)) for name, members in CLASSES.items()}
    lengths = list(map(len, words))
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    values = shares | {
        "log_words": np.log1p(len(words)),
        "mean_word_length": sum(lengths) / n,
        "long_words": sum(length > 12 for length in lengths) / n,
        "distinct_words": len(seen) / n,
        "top_word": max(seen.values(), default=0) / n,
        "words_per_line": len(words) / max(1, len(lines)),
        "repeated_lines": 1 - len(set(lines)) / max(1, len(lines)),
        "log_longest_word": np.log1p(max(lengths, default=0)),
        "capitalised_words": sum(word[:1].isupper() for word in words) / n,
        "distinct_triples": len(set(zip(words, words[1:], words[2:]))) / n,
    }
    return [float(values[name]) for name in FEATURES]


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature and one per chosen pair."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, f], side="right") for f, e in enumerate(self.edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for table, own in zip(self.single, bins):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[_coarse(bins[a], len(self.single[a])), _coarse(bins[b], len(self.single[b]))]
        return 1 / (1 + np.exp(-total))


PAIR_BINS = 8


def _coarse(bins: np.ndarray, n_bins: int) -> np.ndarray:
    return bins * PAIR_BINS // n_bins


def _split(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A shallow regression tree over ordered bins: the step of each bin, from the best ``leaves`` - 1 cuts."""
    cuts = [0, len(gradient)]
    g, h = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)] + 1e-12

    def worth(start, end):
        return (g[end] - g[start]) ** 2 / (h[end] - h[start] + 1.0)

    for _ in range(leaves - 1):
        options = [
            (worth(start, cut) + worth(cut, end) - worth(start, end), cut)
            for start, end in zip(cuts, cuts[1:])
            if end - start > 1
            for cut in [start + 1 + int(np.argmax(worth(start, np.arange(start + 1, end)) + worth(np.arange(start + 1, end), end)))]
        ]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    steps = np.zeros(len(gradient))
    for start, end in zip(cuts, cuts[1:]):
        steps[start:end] = (g[end] - g[start]) / (h[end] - h[start] + 1.0)
    return steps


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, max_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Boost the tables of an additive model on rows of features and 0/1 labels.

    Without rows the model scores 0.5; with one label only, close to that label.
    """
    n, n_features = len(values), len(FEATURES)
    mean = (labels.sum() + 1) / (n + 2)
    base = float(np.log(mean / (1 - mean)))
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(values[:, f], quantiles)) if n else np.zeros(0) for f in range(n_features)]
    model = AdditiveModel(edges, base, [np.zeros(len(e) + 1) for e in edges])
    if len(set(labels.tolist())) < 2:
        return model
    bins = model.bins(values)
    total = np.full(n, base)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            gradient, weight = slopes()
            step = rate * _split(*(np.bincount(bins[f], w, len(table)) for w in (gradient, weight)), leaves=3)
            table += step
            total += step[bins[f]]

    coarse = [_coarse(bins[f], len(model.single[f])) for f in range(n_features)]
    gradient, weight = slopes()

    def table_of(a: int, b: int, w: np.ndarray) -> np.ndarray:
        return np.bincount(coarse[a] * PAIR_BINS + coarse[b], w, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    gains = {(a, b): float((table_of(a, b, gradient) ** 2 / (table_of(a, b, weight) + 1.0)).sum()) for a, b in combinations(range(n_features), 2)}
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=lambda p: (-gains[p], p))[:n_pairs]}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            gradient, weight = slopes()
            g, h = table_of(a, b, gradient), table_of(a, b, weight)
            # A cut of the first feature, then a small tree of the second on each
            # side; the cut counts by what the whole tree explains.
            trees = []
            for cut in range(1, PAIR_BINS):
                step = np.empty_like(table)
                for side in (slice(0, cut), slice(cut, None)):
                    step[side] = rate * _split(g[side].sum(axis=0), h[side].sum(axis=0), leaves=2)
                trees.append(step)
            step = max(trees, key=lambda tree: float((tree * g).sum()))
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def features_of(docs: DataFrame) -> DataFrame:
    """doc_id and the array of text features of each row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([text_features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(compute, f"doc_id {kind}, features array<double>")


def in_hold_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents outside the hold-out, picked by a hash of their ids.

    Rows with a null id or label are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & ~in_hold_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    # At most max_rows short ids: a bounded side to send to every scan of the texts.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked.withColumnRenamed("doc_id", "labelled")), F.col("doc_id") == F.col("labelled"))
    kept = features_of(texts).join(picked, "doc_id").toPandas().sort_values("doc_id", kind="stable")
    values = np.array(kept["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(values, kept["label"].to_numpy(dtype=float))


def _scores(model: AdditiveModel, texts: pa.Array) -> np.ndarray:
    """Scores of all texts; null ones count as empty."""
    return model.score(np.array([text_features(t.as_py() or "") for t in texts], dtype=float).reshape(-1, len(FEATURES)))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every row.

    Null and empty texts get the score of a text without words.  Only the text
    is looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(shared.value, batch.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(in_hold_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that the model, trained on their own labels, does not reject.

    Every row is judged by its own text, whether its id is missing or repeated.
    """
    model = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(at)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
