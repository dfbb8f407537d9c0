"""Models that judge whole documents, on held-out labels and on made-up odd rows."""

import os
import timeit
from base64 import b64encode

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import fertility, jobs, quality, toxicity
from txnrisk.llm.text import read_table


def ranks_right(scored, labels, label):
    """Share of pairs of held-out documents, one of each class, in which the right one scores higher."""
    rows = scored.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id").collect()
    by = [np.array([r["score"] for r in rows if r[label] == value]) for value in (0, 1)]
    return float(np.mean((by[1][:, None] > by[0]) + 0.5 * (by[1][:, None] == by[0])))


def test_quality_of_held_out_documents(spark, data_root):
    data = str(data_root / "sf0.01")
    assert ranks_right(jobs.quality_scores(spark, data), read_table(spark, data, "labels"), "quality") > 0.95


def test_toxicity_of_held_out_documents(spark, data_root):
    data = str(data_root / "sf0.1")
    scored = jobs.toxicity_scores(spark, data).drop("passages")
    assert ranks_right(scored, read_table(spark, data, "labels"), "toxic") > 0.9


def test_segments_match_all_runs():
    """A run is maximal if it scores more than any part of it and lies in no longer run of this kind."""
    rng = np.random.default_rng(1)
    for _ in range(60):
        scores = rng.integers(-3, 4, rng.integers(0, 14)).astype(float)
        total = np.concatenate([[0], np.cumsum(scores)])

        def good(a, b):
            return all(total[a] < total[c] for c in range(a + 1, b + 1)) and all(total[b] > total[c] for c in range(a, b))

        runs = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1) if good(a, b)]
        most = [r for r in runs if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in runs)]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == most


def test_passages_point_into_the_text():
    model = toxicity.ToxicityModel({b"vile": 5.0, b"rotten": 5.0, "évil".encode(): 5.0}, other=-0.1, rate=2.0)
    text = "İ calm words, then VILE, rotten stuff. " + "calm " * 200 + "Évil"
    found = toxicity.toxic_passages(toxicity.WordScores(model), text)
    assert [text[p["start"]:p["end"]] for p in found] == ["VILE, rotten", "Évil"]


@pytest.mark.parametrize("text, passage", [
    ("calm \u201cvile\u201d calm", "vile"), ("calm\u2014vile\u2014calm", "vile"), ("calm\u00a0vile\u2026", "vile"),
    ("\u5929\u6c14" * 9 + "\u574f\u4eba" + "\u5929\u6c14" * 9 + "\u3002", "\u574f\u4eba"),
    ("\u0e01\u0e32" * 9 + "\u0e40\u0e25\u0e27" + "\u0e01\u0e32" * 9, "\u0e40\u0e25\u0e27"),
    ("calm\U0001f595calm", "\U0001f595"),
])
def test_words_end_at_any_punctuation_and_need_no_blanks(text, passage):
    known = {word.encode(): 5.0 for word in ("vile", "\u574f\u4eba", "\u0e40\u0e25\u0e27", "\U0001f595")}
    found = toxicity.toxic_passages(toxicity.WordScores(toxicity.ToxicityModel(known, other=-0.1, rate=2.0)), text)
    assert [text[p["start"]:p["end"]] for p in found] == [passage]


def test_one_letter_beyond_ascii_does_not_slow_a_text_down():
    words = toxicity.WordScores(toxicity.ToxicityModel({}, other=-0.1))
    text = "some words, here and there. " * 2000

    def seconds(text):
        return min(timeit.repeat(lambda: words.of(text), number=1, repeat=7))

    assert seconds(text + "\u00e9") < 5 * seconds(text)


def test_stems_count_characters():
    """A made-up Cyrillic word of ten letters and one that shares only its first four."""
    known = toxicity._stems("\u0433\u0430\u0434\u043e\u0441\u0442\u043d\u044b\u0439\u0434".encode())
    assert [len(stem.decode()) - 1 for stem in known] == [8, 7, 6]
    assert not set(known) & set(toxicity._stems("\u0433\u0430\u0434\u043e\u0432\u0430\u043b\u0438\u0441\u044c".encode()))


def test_models_without_labels(spark, odd_documents):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1), (4, 1, 0)], "doc_id long, quality int, toxic int")
    n = odd_documents.count()
    for module in (quality, toxicity):
        for table in (labels, labels.limit(0)):
            scored = module.score(odd_documents, module.fit(odd_documents, table))
            assert scored.where("score between 0 and 1").count() == n
        assert module.score(odd_documents.limit(0), module.fit(odd_documents.limit(0), labels)).count() == 0
    model = toxicity.fit(odd_documents, labels)
    assert toxicity.without_toxic(odd_documents, model).columns == odd_documents.columns


def test_tables_learn_a_pair():
    """Two features that only matter together."""
    values = np.random.default_rng(2).random((4000, 3))
    label = ((values[:, 0] > 0.5) == (values[:, 1] > 0.5)).astype(float)
    model = quality.fit_tables(values, label)
    assert ((model.log_odds(values) > 0) == label).mean() > 0.9


@pytest.mark.parametrize("text, counts", [
    ("", (0, 0, 0, 0, 0)),
    ("a b c d e a b c d e", (10, 10, 0, 0, 10)),
    ("a b c d e f a b c d e", (11, 11, 0, 0, 10)),
    ("x\n x\nx\n\n\n \n \nx #$", (5, 6, 2, 1, 0)),
    ("é é b", (2, 4, 0, 0, 0)),
])
def test_word_counts(text, counts):
    assert fertility.word_counts(text) == counts


def test_garbled_text_is_rejected(documents, vocabularies):
    rng = np.random.default_rng(3)
    words = "the of and in that with from people time water place under again house small large".split()
    texts = [" ".join(rng.choice(words, 150)) for _ in range(80)]
    garbled = ["".join(chr(c) for c in rng.integers(0x3000, 0x30ff, 600)) + " a b c d e f g h i j k"]
    rows = fertility.judge(documents(texts + garbled), os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")).collect()
    assert [r["doc_id"] for r in rows if not r["kept"]] == [80]


def test_few_long_words_are_judged_by_their_tokens(documents, vocabularies):
    """Lines of encoded bytes, made up for this test, among ordinary texts."""
    rng = np.random.default_rng(4)
    words = "the of and in that with from people time water place under again house small large".split()
    texts = [" ".join(rng.choice(words, 150)) for _ in range(80)]
    texts.append("\n".join(b64encode(rng.bytes(57)).decode() for _ in range(12)))
    rows = fertility.judge(documents(texts), os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")).collect()
    assert [r["doc_id"] for r in rows if not r["kept"]] == [80]


def test_entropy_reads_every_token():
    def entropy(ids):
        return fertility.token_measures(np.array(ids), len(ids), np.zeros(300, bool))[2]

    assert entropy(range(255)) == pytest.approx(1) and entropy([5]) == 1 and entropy([5] * 50) == 0
    assert entropy([*range(128), *[7] * 127]) == pytest.approx(128 / 255)
    assert entropy([1, 2] * 20) == pytest.approx(np.log(2) / np.log(40))


def test_tokeniser_odd_rows(odd_documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    rows = fertility.judge(odd_documents.withColumn("lang", F.lit(None)), path)
    assert rows.count() == odd_documents.count() and rows.where("kept is null").count() == 0
    assert fertility.judge(odd_documents.limit(0), path).count() == 0
