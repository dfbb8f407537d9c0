"""Each stage from documents to packed sequences, on documents made up for the tests."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

LINE = "This line of a licence stands in many documents."
PLAIN = ["river", "stone", "market", "window", "garden", "letter", "summer", "bridge", "paper", "music", "forest", "silver",
         "morning", "kitchen", "doctor", "island", "teacher", "winter", "yellow", "travel", "simple", "number", "coffee"]
RUDE = ["zorgle", "blatfink", "snurk", "grubwit", "mugplonk"]


def _prose(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


@pytest.fixture(scope="module")
def corpus(documents, spark, tmp_path_factory):
    """Ids of toxic documents, and a folder with tables: every fourth text is toxic, and some are odd."""
    rng = random.Random(11)
    texts = [_prose(rng, PLAIN, 60) + (" " + _prose(rng, RUDE, 12) if i % 4 == 0 else "") for i in range(400)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    texts += [None, "", " ", "é字 " * 5000]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return {i for i, _, toxic in labels if toxic}, folder


def _ids(docs):
    return {row["doc_id"] for row in docs.select("doc_id").collect()}


def test_toxic_documents_go(spark, corpus):
    toxic, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(kept) == _ids(docs) - toxic


def test_shared_lines_stay_once(spark, documents):
    docs = documents([f"own text {i}\n{LINE}\nend {i}" for i in range(5)] + [None, "", "own text 9"])
    kept = {row["doc_id"]: row for row in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert [kept[i]["text"] for i in range(8)] == [
        *[f"own text {i}\nend {i}" for i in range(4)], f"own text 4\n{LINE}\nend 4", None, "", "own text 9"]
    assert all(row["n_chars"] == len(row["text"]) for row in kept.values() if row["text"])


def test_one_of_near_copies_stays(spark, documents):
    rng = random.Random(4)
    texts = [_prose(rng, PLAIN, 200) for _ in range(5)]
    docs = documents([*texts, texts[0], texts[0], texts[3], None, ""])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 2, 3, 4, 8]  # texts without words are alike


def test_small_sources_gain(spark, documents):
    docs = documents(["some text of a source"] * 900).union(documents(["some text of a source"] * 100, range(900, 1000), "few"))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    count = {row["source"]: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert 650 < count["s"] < 850 and 190 < count["few"] < 310  # expected: 750 and 250


def test_all_stages(spark, corpus, vocabularies):
    toxic, folder = corpus
    pieces = corpus_pipeline.run(spark, folder)
    assert not _ids(pieces) & toxic
    places = {}
    for row in pieces.collect():
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for own in places.values():
        ends = [0, *[offset + length for offset, length in sorted(own)]]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert pieces.agg(F.count("doc_id")).first()[0] > 200
