"""Phrases against plain counts of the same texts, which are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, least, share, best):
    counts, total = Counter(), Counter()
    for row in rows:
        lang = "und" if row["lang"] is None else row["lang"]
        for piece in re.split("[.,;:!?\n-\r]", (row["text"] or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p in phrases for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and 100 * phrases[p] >= share * counts[(p[0], *p[i:j])]}
    found = {}
    for p, a in phrases.items():
        if p not in inner:
            cuts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, (left, right) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, own in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:best], start=1))


# narrow ranges and small blocks cut through most phrases
@pytest.mark.parametrize("per_task, block_size", [(300, 10_000_000), (10_000_000, 200), (10_000_000, 10_000_000)])
def test_phrases(documents, odd_documents, monkeypatch, per_task, block_size):
    count = collocations.count_phrases
    monkeypatch.setattr(collocations, "count_phrases",
                        lambda *args: count(*args, per_task=per_task, block_size=block_size))
    rng = random.Random(6)
    words = ["the", "The", "of", "new", "york", "city", "é", "É", "字", "a-b", "a!b", "a\x01b", "$", "\x1c", "\xa0x"]
    blanks = [" ", " ", " ", "  ", "\t", "\n", ". ", ","]
    texts = ["".join(rng.choice(words) + rng.choice(blanks) for _ in range(rng.randrange(80))) for _ in range(150)]
    docs = documents(texts + ["the same long passage of text"] * 40).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, ["en", "x y", "", None])), (F.col("doc_id") % 4 + 1).cast("int")))
    docs = docs.union(odd_documents)
    found = collocations.collocations(docs, least=5, best=40)
    assert sorted(map(tuple, found.collect())) == expected(docs.collect(), 5, 80, 40)


def test_quicksort():
    rng = np.random.default_rng(5)
    columns, times = list(rng.integers(0, 4, (3, 400))), rng.integers(1, 4, 400)
    counts = Counter()
    for *keys, n in zip(*(column.tolist() for column in columns), times.tolist()):
        for length in range(1, 4):
            if 0 not in keys[:length]:
                counts[tuple(keys[:length])] += n
    found = collocations.frequent_prefixes(columns, times, 20)
    assert {tuple(int(c[row]) for c in columns[:length]): n for row, length, n in found} == {
        k: n for k, n in counts.items() if n >= 20}


def test_empty_table(odd_documents):
    assert collocations.collocations(odd_documents.limit(0)).count() == 0
