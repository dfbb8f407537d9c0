"""Group near-duplicate documents by SimHash fingerprints.

Two fingerprints at most ``d`` bits apart share a value at most half of ``d``
from each.  So every distinct fingerprint emits all values in the ball of that
radius, and equal values bring linked fingerprints together, whatever bits
differ.  Values are dealt out by parity bits, and all values of a fingerprint
that go to one bucket travel as the fingerprint itself: a bucket forms them
on arrival, so the shuffle carries a few dozen rows for a fingerprint instead
of some two thousand.  A bucket returns a spanning forest, never all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import join_uneven
from txnrisk.operators.components import connected_components
from txnrisk.session import materialize

VALUES_PER_BUCKET = 1 << 21
_CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes: A to Z and ASCII blanks only
    if not words:
        return 0
    width = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), runs), ">u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of each document; a null text counts as empty."""

    def hashed(batches):
        for batch in batches:
            bits = [fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), np.array(bits, np.uint64).view(np.int64)],
                                  names=["doc_id", "fingerprint"])

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(hashed, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _ball(radius: int) -> np.ndarray:
    """All 64-bit masks of at most ``radius`` ones, those with fewer ones first."""
    return np.array([sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(64), n)],
                    np.uint64)


def _groups(n: int) -> np.ndarray:
    """Split the 64 bit positions into ``n`` interleaved groups, each as a mask."""
    return np.array([sum(1 << i for i in range(g, 64, n)) for g in range(n)], np.uint64)


def _parities(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Bit g of the result is the parity of the bits of a value that lie in group g."""
    out = np.zeros(values.shape, np.int64)
    for g, mask in enumerate(groups):
        out |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << g
    return out


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` points reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _meet(values: np.ndarray, owners: np.ndarray, prints: np.ndarray, distance: int):
    """Links between fingerprints that emitted the same value, each group's as a star around its first."""
    order = np.argsort(values, kind="stable" if distance % 2 else None)  # odd: the centre must have the fewest flips
    values, owners = values[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    centre = np.repeat(owners[first], np.diff(np.append(first, len(values))))
    close = (centre != owners) & (np.bitwise_count(prints[centre] ^ prints[owners]) <= distance)
    pairs = np.unique(centre[close] * len(prints) + owners[close])
    return pairs // len(prints), pairs % len(prints)


def _bucket_links(bucket: int, prints: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint of a bucket, the index of the first one it is linked with there.

    A bucket that holds many more fingerprints than planned is worked through
    in several passes, each over its own share of the values.
    """
    ball = _ball((distance + 1) // 2)
    kind, home = _parities(ball, groups), _parities(prints, groups)
    members = {k: np.flatnonzero(home == (bucket ^ k)) for k in np.unique(kind)}
    total = sum(len(members[k]) * int((kind == k).sum()) for k in members)
    passes = -(-total // (4 * VALUES_PER_BUCKET))
    root = np.arange(len(prints))
    for turn in range(passes):
        values, owners = [], []
        for flip, k in zip(ball, kind):
            value = prints[members[k]] ^ flip
            mine = members[k]
            if passes > 1:
                share = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
                chosen = share % np.uint64(passes) == turn
                value, mine = value[chosen], mine[chosen]
            values.append(value)
            owners.append(mine)
        a, b = _meet(np.concatenate(values), np.concatenate(owners), prints, distance)
        root = _roots(len(prints), np.concatenate([a, np.arange(len(prints))]), np.concatenate([b, root]))
    return root


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` holds distinct ``fingerprint`` values with a unique ``node``.
    """
    ball = _ball((distance + 1) // 2)
    buckets = max(1, prints.count() * len(ball) // VALUES_PER_BUCKET)
    groups = _groups(min(40, max(1, int(buckets - 1).bit_length())))
    home = F.lit(0).cast("long")
    for g, mask in enumerate(groups.view(np.int64)):
        home += F.shiftleft((F.bit_count(F.col("fingerprint").bitwiseAND(int(mask))) % 2).cast("long"), g)
    kinds = F.array(*[F.lit(int(k)).cast("long") for k in np.unique(_parities(ball, groups))])
    dealt = (prints.withColumn("home", home).withColumn("kind", F.explode(kinds))
             .select("node", "fingerprint", F.col("home").bitwiseXOR(F.col("kind")).alias("bucket")))

    def linked(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        node, found = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        root = _bucket_links(int(key[0]), found, groups, distance)
        own = root != np.arange(len(root))
        return pd.DataFrame({"a": node[own], "b": node[root[own]]})

    return dealt.groupBy("bucket").applyInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts without words have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they come.  A row without a
    ``doc_id`` links nothing and has no component.  ``doc_id`` is an integer.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.where(F.col("doc_id").isNotNull())
                           .groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"), F.count(F.lit(1)).alias("documents")))
    found = connected_components(links(distinct, distance))
    component = (distinct.join(found, "node", "left")
                 .select("fingerprint", "documents", F.coalesce("component", "node").alias("component_id")))
    return join_uneven(prints, component, ["fingerprint"], "documents", prints.count(), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their group in ``groups`` (see :func:`near_duplicates`), each once.

    Rows without a ``doc_id`` belong to no group and stay.
    """
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .union(docs.where(F.col("doc_id").isNull())))
