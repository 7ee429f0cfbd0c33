"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run`` applies the stages in order to the ``documents`` table of a folder.
Each stage's result is stored before the next one starts, so a stage never
repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm import bpe, exact_dedup, quality_model, simhash, source_mix
from sightline.llm.common import staged
from sightline.llm.queries import ranks_path
from sightline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the folder's labels, rejects."""
    return quality_model.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.representatives(docs, shingle_words=4, radius=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources meet their weights, in training order."""
    return source_mix.training_order(docs, source_mix.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and its training position, sorted by it."""
    # Stored files are read back in any order.  Sorting comes before encoding,
    # since a range sort reads its input twice.
    in_order = docs.orderBy("training_position", "doc_id")
    return bpe.encode_texts(in_order, ranks_path(), carried=("training_position",))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that training uses, in training order."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
