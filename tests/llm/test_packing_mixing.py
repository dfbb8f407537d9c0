import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import mixing, packing


def layout(packed, capacity):
    """Check that sequences have neither gaps nor overlaps; return how many there are."""
    sequences = {}
    for row in packed.select("sequence_id", "offset", "item.length").collect():
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("per_task, spare", [(50, 1.1), (200_000, 1.01)])  # tiny tasks leave more gaps
def test_packing_is_tight_and_whole(spark, monkeypatch, per_task, spare):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", per_task)
    lengths = np.random.default_rng(4).integers(1, 101, 2000).tolist()
    items = spark.createDataFrame(list(enumerate(lengths)), "bin long, length long")  # a column named like an inner one
    packed = packing.pack(items, capacity=100)
    assert packed.select("item.bin").distinct().count() == len(lengths)
    assert layout(packed, 100) <= math.ceil(sum(lengths) / 100) * spare


def test_items_that_never_fit_together(spark):
    items = spark.range(500).select(F.lit(60).alias("length"))
    assert layout(packing.pack(items, capacity=100), 100) == 500


def test_pieces_match_the_tokenizer(odd_documents, vocabularies):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.token_pieces(docs, os.path.join(vocabularies, "byte_bpe_50k.tiktoken"), capacity=64).collect()
    for doc in docs.select("doc_id", "text").collect():
        own = sorted((p for p in pieces if p["doc_id"] == doc["doc_id"]), key=lambda p: p["piece"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == reference.encode(doc["text"] or "", add_special_tokens=False).ids + [0]
        assert all(p["length"] == 64 for p in own[1:]) and own[0]["start"] == 0
        assert [p["piece"] for p in own] == list(range(len(own)))


@pytest.mark.parametrize("text", ["start " + " " * 1_500_000 + "word", "a" + "\n" * 1_500_000 + "word", " " * 150_000,
                                  "x" + " " * 150_000 + "<|endoftext|>", "a <|endoftext|> b"])
def test_long_runs_and_special_tokens(vocabularies, text):
    """Texts made up to break a split pattern."""
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    known = packing.load_vocabulary(os.path.join(vocabularies, "byte_bpe_50k.tiktoken"))
    assert packing.token_ids(known, text) == reference.encode(text, add_special_tokens=False).ids


def test_empty_table(odd_documents, vocabularies):
    pieces = packing.token_pieces(odd_documents.limit(0), os.path.join(vocabularies, "byte_bpe_50k.tiktoken"))
    assert packing.pack(pieces).count() == 0


@pytest.mark.parametrize("rate", [0.01, 0.7, 3.0, 900.0])
def test_poisson_steps(rate):
    steps = mixing.poisson_steps(rate)
    counts = np.searchsorted(steps, np.linspace(0, 1, 200_001)[:-1], side="right")
    assert abs(counts.mean() - rate) < 0.01 * rate + 0.001
    assert abs(counts.var() - rate) < 0.05 * rate + 0.001


def test_sources_reach_their_weights(documents):
    docs = documents(["some text here"] * 3000, source="large").union(documents(["some text here"] * 300, source=None))
    weights = docs.sparkSession.createDataFrame([("large", 1.0), (None, 1.0)], "source string, weight double")
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    mixed = mixing.replicate(docs, mixing.repetition_rates(docs, weights))
    size = {r["source"]: r["count"] for r in mixed.groupBy("row.source").count().collect()}
    assert abs(size["large"] - 1650) < 160 and abs(size[None] - 1650) < 160
    assert sorted(mixed.select("row.doc_id", "copy").collect()) == sorted(
        mixing.replicate(docs, mixing.repetition_rates(docs, weights)).select("row.doc_id", "copy").collect())


def test_mixing_odd_rows(odd_documents):
    mixed = mixing.replicate(odd_documents, mixing.repetition_rates(odd_documents))
    assert mixed.select("row.*").columns == odd_documents.columns
    empty = odd_documents.limit(0)
    assert mixing.replicate(empty, mixing.repetition_rates(empty)).count() == 0
