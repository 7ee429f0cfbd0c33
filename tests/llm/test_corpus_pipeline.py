"""Stages of the corpus pipeline, on small texts invented for these tests."""

import os
import random

import tiktoken

import corpus_pipeline
from sightline.llm import bpe, exact_dedup, source_mix


def test_tokens_come_in_training_order(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(1, 40), "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    # Files of unlike size, which are not read back in the order of their names.
    mixed.repartitionByRange(7, "doc_id").write.parquet(str(tmp_path / "mixed"))
    found = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    places = [(r.training_position, r.doc_id) for r in found]
    assert places == sorted((r.training_position, r.doc_id) for r in mixed.collect()) and len(places) > 300
    assert all(r.ids for r in found)


def test_texts_of_rows_without_an_id_stay_once(spark):
    rng = random.Random(7)
    a, b, c = (" ".join(f"w{rng.randrange(10**5)}" for _ in range(60)) for _ in range(3))
    rows = [(None, a, "s"), (7, a, "s"), (3, a, "s"), (None, b, "s"), (None, c, "s"), (None, c + " ", "s"), (9, "other words", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.keep_id for r in exact_dedup.find_copies(docs).collect() if r.doc_id in (3, 7)} == {3}
    left = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_copies(spark, docs.where(docs.text != c + " "), ""), "")
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(3, a), (None, b), (None, c), (9, "other words")], key=str)
    assert {r.text for r in corpus_pipeline.mix(spark, left, "").collect()} == {a, b, c, "other words"}


def test_repeated_rows_count_once(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{rng.randrange(10**5)}" for _ in range(50)), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:20] * 3, "doc_id long, text string, source string")
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(map(tuple, once.collect())) == rows
    assert sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect())) == rows
    # Without that, each repeated row is trained on as often as planned for it.
    copies = source_mix.mix_sources(docs).agg({"copies": "sum"}).first()[0]
    assert corpus_pipeline.mix(spark, docs, "").count() == copies


def labelled_corpus(spark, n=240):
    """Invented prose (label 1) and junk (label 0), with labels for most."""
    rng = random.Random(9)
    prose = ["river", "house", "walked", "slowly", "the", "and", "of", "garden", "evening", "stone", "window", "under"]

    def text(good):
        if good:
            return ". ".join(" ".join(rng.choice(prose) for _ in range(rng.randint(6, 14))).capitalize() for _ in range(12)) + "."
        return " ".join(rng.choice(["$$$", "#buy#", "|", "CLICK", "0x9f", "&&&"]) for _ in range(rng.randint(5, 90)))

    rows = [(i, text(i % 3 > 0), "en", "ab"[i % 2]) for i in range(n)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(n) if i % 8]
    return rows, (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), text


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    rows, (docs, labels), text = labelled_corpus(spark)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    more = [(None, text(False), "en", "a"), (None, text(True), "en", "a"), (8, text(False), None, "b"), (None, None, None, None)]
    kept = corpus_pipeline.keep_good(spark, docs.union(spark.createDataFrame(more, docs.schema)), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*(r for r in rows if r[0] % 3 > 0), more[1]], key=str)


def test_whole_pipeline(spark, tmp_path):
    rows, (docs, labels), text = labelled_corpus(spark)
    copies = [(1000, rows[1][1], "en", "a"), (1001, rows[2][1].replace(" ", "\n"), "en", "b"), (None, rows[4][1], "en", "a")]
    docs.union(spark.createDataFrame(copies, docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("other", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(bpe.read_ranks(path))}, special_tokens={})
    texts = {i: t for i, t, *_ in rows}
    assert {r.doc_id for r in found} <= {i for i in texts if i % 3 > 0}
    assert all(other.decode(r.ids) == texts[r.doc_id] for r in found)
    places = [r.training_position for r in found]
    assert places == sorted(places) and len({r.doc_id for r in found}) > 80
