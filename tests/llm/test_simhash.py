import random

import numpy as np
import pytest
import xxhash

from txnrisk.llm import simhash
from txnrisk.operators.components import connected_components


def slow_fingerprint(text, width=4):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").split()]
    if not words:
        return 0
    runs = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance):
    """Component of each value, comparing all pairs."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_matches_the_definition():
    rng = random.Random(2)
    for n in (0, 1, 3, 4, 5, 200):
        text = " ".join(rng.choice(["Alpha", "beta", "ÉTÉ", "\t", "x\ny"]) for _ in range(n))
        assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_find_every_pair_within_the_distance(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "VALUES_PER_BUCKET", 1 << 13)  # several buckets, some of them in several passes
    rng = random.Random(distance)
    values = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.links(prints, distance)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == smallest_reachable(values, distance)


def test_groups_of_documents(documents):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base), " ".join([*base[:-1], "other"]), "something else entirely in this text", None, "", " ".join(base)]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts, [7, 5, 3, 9, 8, 6])).collect()}
    assert [rows[i]["component_id"] for i in (7, 5, 6, 3, 9, 8)] == [5, 5, 5, 3, 8, 8]
    assert rows[9]["fingerprint"] == "0" * 16


def test_odd_rows(odd_documents):
    groups = simhash.near_duplicates(odd_documents)
    assert groups.count() == odd_documents.count()
    assert groups.where("doc_id is null and component_id is not null").count() == 0
    kept = simhash.one_of_each_group(odd_documents, groups)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and None in ids
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500)], "a long, b long")
    rows = connected_components(path).collect()
    assert len(rows) == 201 and {r["component"] for r in rows} == {0}
