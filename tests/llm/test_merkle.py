"""The manifest against trees built in one go from the same rows; every text here is made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import merkle


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of nodes, and each node's siblings on its way there as (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, at):
            first = place // 3 * 3
            way.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], ways


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees, found = {}, []
    for source in sources:
        own = sorted(by_source[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[source] = own, *tree([leaf(r, r["text"]) for r in own])
    root, outer = tree([trees[source][1] for source in sources])
    for source, last in zip(sources, outer):
        own, subroot, ways = trees[source]
        for row, way in zip(own, ways):
            folded = leaf(row, row["received"])
            for before, after in way + last:
                folded = sha(before + folded + after)
            proof = sha("".join(before + after for before, after in way + last))
            found.append((row["doc_id"], leaf(row, row["text"]), subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("superblock", [3, 9, 3 ** 7])  # small ones need several rounds of outer nodes
def test_trees(documents, odd_documents, superblock):
    docs = odd_documents
    for source, size in (("a", 61), ("b", 1), (None, 4), ("é", 27), ("B", 10)):
        docs = docs.union(documents([f"text\n{i}" for i in range(size)], range(100, 100 + size), source))
    docs = docs.withColumn("received", F.when(F.expr("doc_id % 2 = 0"), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(
        F.col("text"))).withColumn("tree", F.lit("a column named like an inner one"))
    found = merkle.manifest(docs, "received", superblock)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs.collect())


def test_untouched_and_empty_tables(odd_documents):
    assert odd_documents.count() == merkle.manifest(odd_documents).where("verified").count()
    assert merkle.manifest(odd_documents.limit(0)).count() == 0
