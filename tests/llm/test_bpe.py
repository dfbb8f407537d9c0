"""Tokens against the tokenizers library with its default settings; every text here is made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import bpe


@pytest.fixture(scope="module")
def path(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference(path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def ids_of(text, path):
    return np.frombuffer(bpe.load(path).encode([text])[0], "<u4").tolist()


@pytest.mark.parametrize("text", [
    "", " ", "   ", "a  b   c", " a\n b \n\n  c\t", "it's we'll I'D 'tis", "x" * 3000, "ab" * 2000, "\n" * 70 + "a",
    "a <|endoftext|> b<|endoftext|>", "<|endoftext|", "été 字典 \U0001f600\U0001f600 เลว",
    "a b   c d \x1c e\x85", "1234567890 12,5 ½ ՘՘ a՘", "\x00\x01�￾",
])
def test_ids_match_the_library(text, path, reference):
    assert ids_of(text, path) == reference.encode(text, add_special_tokens=False).ids
    assert bpe.load(path).decode(bpe.load(path).encode([text])[0]) == reference.decode(ids_of(text, path), skip_special_tokens=False)


def test_random_texts(path, reference):
    rng = random.Random(8)
    signs = ["a", "e", "th", "the ", " ", "  ", "\n", "'s", "'", ".", "9", "é", "字", "́", " ", "\U0001f600", "Z"]
    for _ in range(1000):
        text = "".join(rng.choices(signs, k=rng.randrange(60)))
        assert ids_of(text, path) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("sign", [" ", "\n", "x"])
def test_very_long_runs(sign, path, reference):
    text = "start " + sign * 300_000 + "end"
    assert ids_of(text, path) == reference.encode(text, add_special_tokens=False).ids


def test_tables(odd_documents, path, reference):
    tokens = bpe.encode(odd_documents, path)
    back = bpe.decode(tokens, path)
    assert sorted(map(str, back.collect())) == sorted(
        map(str, odd_documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()))
    assert bpe.decode(bpe.encode(odd_documents.limit(0), path), path).count() == 0
