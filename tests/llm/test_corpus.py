"""Corpus operators against plain versions, on small texts invented for these tests."""

import gzip
import io
import os
import random

import brute
import numpy as np
import pytest

from sightline.llm import bpe, exact_dedup, license_scan, quality_model, quality_rules, queries, quote_links, simhash, source_mix, suffix_dedup, warc

DOCS = "doc_id long, text string, lang string, source string, size string, words string"


def made_up_texts():
    rng = random.Random(3)
    words = ["alpha", "beta", "Gamma", "Ünder", "d'or", "x1", "|", "&", "zeta,", "eta."]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))

    passage, near = text(80), text(300)
    texts = [None, "", "   \n", "one", "a b c", text(60), text(60) + passage, passage + text(30), passage, passage.replace(" ", "  ")]
    texts += ["z" * 450, "same line\n" * 60, "CC  BY all rights reserved, cc-by CC BY", "General Public\nLicense cc by", near, near + " tail", text(5000)]
    texts += [texts[5]] * 3
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with null and clashing extra columns."""
    rows = [(k, v, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", "9", None) for k, v in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_license_places(docs, none, texts):
    got = {r.doc_id: tuple(r)[1:6] for r in license_scan.license_labels(docs).collect()}
    assert got == {k: brute.licenses(v) for k, v in texts.items()}
    assert license_scan.license_labels(none).collect() == []


def test_license_notice_with_a_changed_word(spark):
    notice = next(iter(license_scan.NOTICES)).replace("copy", "printed copy")
    row = license_scan.license_labels(spark.createDataFrame([(1, f"Before. {notice} and after")], "doc_id long, text string")).first()
    assert row.labels == "apache-2.0" and row.base_labels == "" and 0.8 <= row.score <= 1


def test_license_places_of_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, "cc by"), (None, "all rights reserved, cc by"), (7, "x cc by"), (7, "x cc by"), (7, "CC-BY cc by"), (None, None)]
    found = license_scan.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_base, r.labels) for r in found], key=str) == sorted([
        (None, 2, 1, "cc-by"), (None, 5, 2, "cc-by,reserved"), (7, 3, 1, "cc-by"), (7, 3, 1, "cc-by"), (7, 4, 2, "cc-by"), (None, 0, 0, ""),
    ], key=str)


def test_license_phrases_by_the_hundred_thousand(spark):
    row = license_scan.license_labels(spark.createDataFrame([(1, "CC BY " * 100_000)], "doc_id long, text string")).first()
    assert tuple(row)[1:] == (200_000, 100_000, 0, 199_998, "cc-by", "cc-by", 1.0)


@pytest.mark.parametrize("length, crowd", [(200, 10_000), (200, 1), (77, 10_000)])
def test_repeated_passages(docs, texts, length, crowd, monkeypatch):
    found = suffix_dedup.repeated_passages
    monkeypatch.setattr(suffix_dedup, "repeated_passages", lambda texts, n: found(texts, n, crowd))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, brute.sha256(bytes(r.kept))) for r in suffix_dedup.cut_repeats(docs, length).collect()}
    assert got == brute.cut_repeats(texts, length)


def test_repeated_passages_of_rows_with_missing_and_repeated_ids(spark, none):
    passage = "".join(chr(97 + i * i % 23) for i in range(97)) * 3
    rows = [(None, f"A {passage} B"), (1, passage), (2, f"{passage}."), (2, "other"), (2, f"no {passage}"), (None, None), (3, "alone " * 20), (3, "alone " * 20)]
    found = suffix_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 200).collect()
    plain = brute.cut_repeats(dict(enumerate(text for _, text in rows)), 200)
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, brute.sha256(bytes(r.kept))) for r in found), key=str) == sorted(
        ((doc, *plain[i]) for i, (doc, _) in enumerate(rows)), key=str
    )
    assert suffix_dedup.cut_repeats(none, 200).collect() == []


def test_exact_copies(docs, none, texts):
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.find_copies(docs).collect()}
    assert got == brute.copies(texts)
    assert exact_dedup.find_copies(none).collect() == []


def test_clashing_digests_are_told_apart_by_text(docs, texts):
    from pyspark.sql import functions as F

    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.find_copies(docs, lambda t: F.substring(F.md5(t), 1, 1)).collect()}
    assert got == brute.copies(texts)


def test_quality_measures(docs, none, texts):
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judge_quality(docs).collect()}
    assert got == {k: brute.measures(v) for k, v in texts.items()}
    assert quality_rules.judge_quality(none).collect() == []


def test_mix_meets_targets_and_agrees_with_reruns(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 60), [None, "a", "b", "b", "b"][i % 5]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).toPandas()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - by["size"].sum()) < 1 and (by.target <= 3 * by["size"] + 1e-6).all()
    assert (abs(by.taken / by.target - 1) < 0.01).all() and (mixed.taken <= 3 * mixed["size"]).all()
    assert all(0 <= p <= 1 for row in mixed.positions for p in row)
    again = source_mix.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))
    assert source_mix.training_order(docs, source_mix.mix_sources(docs)).count() == mixed.copies.sum()


def test_mix_of_nothing(docs, none):
    assert source_mix.mix_sources(none).collect() == []
    assert source_mix.mix_sources(docs.where("doc_id < 3")).agg({"taken": "sum"}).first()[0] == 0


def test_model_learns_a_pair_of_features():
    rng = np.random.default_rng(1)
    values = rng.random((3000, len(quality_model.FEATURES)))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    score = quality_model.fit(values[:2000], labels[:2000]).score(values[2000:])
    assert ((score > 0.5) == labels[2000:]).mean() > 0.9
    assert np.allclose(quality_model.fit(values[:0], labels[:0]).score(values[:2]), 0.5)


def test_quality_scores(spark, docs, none):
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(20)], "doc_id long, quality int, toxic int")
    model = quality_model.train(docs, labels)
    scored = quality_model.score_quality(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality_model.score_quality(none, quality_model.train(none, labels)).collect() == []


def test_archives(spark):
    pages = {1: None, 2: "", 3: "<p>é</p>", 4: "<p>é</p>", 5: "x\r\n\r\ny" * 9000, 6: "\r\n"}
    table = spark.createDataFrame([(k, None if k == 2 else f"http://h/{k}\n", v) for k, v in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(table).collect()}
    assert got == brute.warc_rows(pages)
    assert {r.record_type for r in warc.archive_round_trip(table, min_bytes=10_000_000).collect()} == {"response"}
    assert warc.archive_round_trip(table.where("false")).collect() == []


def test_corrupted_archive_is_noticed():
    record = warc.make_record(1, "u", b"payload", 7, warc.digest_of(b"payload"))
    assert [r["payload"] for r in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    # Deliberately corrupted for this test.
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(record).replace(b"payload\r\n\r\n", b"paXload\r\n\r\n")))))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_near_copies(docs, none, texts):
    prints = {k: brute.fingerprint(v) for k, v in texts.items()}
    groups = brute.components(prints)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (prints[k], groups[k]) for k in texts}
    assert simhash.near_duplicates(none).collect() == []


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {i: rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for i in range(900)}
    prints = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in values.items()], "doc_id long, fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.near_links(prints).collect()]
    root = {v: v for v in values.values()}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[find(a)] = find(b)
    groups = brute.components(values)
    assert len({(groups[i], find(v)) for i, v in values.items()}) == len(set(groups.values())) == len({find(v) for v in values.values()})


def test_tokens_equal_another_encoder(docs, none, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks(path))}
    other = tiktoken.Encoding("other", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    assert got == {k: (other.encode_ordinary(v or ""), (v or "").encode()) for k, v in texts.items()}
    assert bpe.token_digests(none, path).collect() == []


def test_conversations_from_quotations(spark):
    # Invented mail: 2 answers 1, 3 answers 2 with both quoted, 4 quotes words only, 5 quotes something unknown.
    rows = [
        (1, "ann", "Shall we meet?"), (2, "bob", "Yes.\n> Shall  we meet?"), (3, "ann", "When?\n> Yes.\n>> Shall we meet?"),
        (4, "bob", "At noon.\n> when?"), (5, "eve", "Hm\n> who knows"), (6, None, None), (7, "eve", "> 1\n"),
    ]
    got = {r.message_id: (r.conversation_id, r.reply_depth, r.text) for r in quote_links.build_conversations(
        spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert got == {1: (1, 0, "Shall we meet?"), 2: (1, 1, "Yes."), 3: (1, 2, "When?"), 4: (1, 3, "At noon."), 5: (5, 0, "Hm"), 6: (6, 0, ""), 7: (7, 0, "")}


def test_copied_conversations_stay_apart(spark):
    # Invented mail: 300 conversations of the same three messages, over more slices than one text fits in.
    thread = ["Hello", "Hi.\n> Hello", "Fine?\n> Hi.\n>> Hello"]
    rows = [(10 * c + turn, "ann", text) for c in range(300) for turn, text in enumerate(thread)]
    found = quote_links.build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string").repartition(5))
    assert {tuple(r)[:4] for r in found.collect()} == {(10 * c, t, 10 * c + t, 10 * c + t - 1 if t else None) for c in range(300) for t in range(3)}
    assert quote_links.build_conversations(found.select("message_id", "role", "text").where("false")).collect() == []


def test_replies_follow_paragraphs_and_deeper_quotations(spark):
    # Invented mail: 2 is empty, 3 answers it, 4 answers a message that is missing, 5 and 6 quote one paragraph of 1 and of 4.
    rows = [
        (1, "ann", "Hello all,\n\nshall we meet\non Monday?\n\nAnn"), (2, "bob", None),
        (3, "ann", "Nobody?\n> \n>> Hello all,\n>>\n>> shall we meet\n>> on Monday?\n>>\n>> Ann"),
        (4, "eve", "Too late.\n\nNext week then.\n> This one is lost.\n>> Nobody?"), (5, "bob", "Yes!\n> shall we meet\n> on Monday?"),
        (6, "ann", "> Next week then.\nFine.\n> not in any message"), (7, "bob", "Good.\n> Fine.\n>> Next week then."),
    ]
    found = quote_links.build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 3, 5: 1, 6: 4, 7: 6}
    assert {r.message_id: r.reply_depth for r in found} == {1: 0, 2: 0, 3: 1, 4: 2, 5: 1, 6: 3, 7: 4}


def test_messages_without_an_id_stay(spark):
    # Invented mail.
    rows = [(None, "ann", "Hello"), (1, "ann", "Hello"), (2, "bob", "Hi.\n> Hello"), (None, "bob", "Hi.\n> Hello")]
    found = quote_links.build_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (None, 0, None, None, "ann", "Hello"), (1, 0, 1, None, "ann", "Hello"), (1, 1, 2, 1, "bob", "Hi."), (None, 0, None, None, "bob", "Hi."),
    ], key=str)


def test_license_notices_with_a_replaced_word(spark):
    rows = [("This work is licensed under the Creative Commons Attribution 4.0 International License", "cc-by-4.0")]
    for notice, label in license_scan.NOTICES.items():
        words = notice.split()
        rows += [(" ".join([*words[:i], "other", *words[i + 1 :]]), label) for i in range(len(words)) if words[i].isalpha()]
    found = license_scan.license_labels(spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], "doc_id long, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert all(label in by_id[i].labels.split(",") and 0.9 < by_id[i].score for i, (_, label) in enumerate(rows))
    assert abs(by_id[0].score - 12 / 13) < 1e-9


def test_prose_with_many_repeated_lines_fails(spark):
    rng = random.Random(6)

    def paragraphs(n):
        return [" ".join(f"w{rng.randrange(10**5):05}" for _ in range(15)) for _ in range(n)]

    mixed = paragraphs(60) + ["Read more"] * 40
    rng.shuffle(mixed)
    rows = [(i, "\n".join(paragraphs(60)), "en", "web") for i in range(20)] + [(20, "\n".join(mixed), "en", "web")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id: "dup_line_share" in r.failed_rules for r in judged} == {i: i == 20 for i in range(21)}
    assert {r.doc_id for r in judged if r.kept} == set(range(20))


def test_mixed_corpus_is_in_training_order(spark, tmp_path):
    rows = [(i, "w " * (i % 7), "ab"[i % 2]) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    firsts = [r.positions[0] if r.positions else 2 for r in queries.mix_corpus(spark, str(tmp_path)).collect()]
    assert len(firsts) == 300 and firsts == sorted(firsts) and firsts[0] < 1 and firsts[-1] == 2
