"""Fingerprints of documents that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table: every paragraph digest is
added to three of its cells.  Two fingerprints subtract cell by cell, which
cancels what the versions share; peeling cells that hold one digest then
recovers the digests of the rest.  If more differs than the cells can hold, both
sides are sketched again with four times as many.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

CELLS = 24
ROWS_AT_ONCE = 256
_SENTENCE = re.compile(rb"\n+|(?<=[.!?]) +")
LONG = 400  # bytes from which a sentence is cut further
_SHORTEST, _LONGEST = 32, 1024  # bytes of a piece of a long sentence, but for the last
_NEAR = 16  # bytes that decide whether a piece ends behind them
_CHECK = 20  # low bits of a digest that follow from the others, so that a cell with one digest is known as such
_LOW = (1 << _CHECK) - 1
_MIX, _SHIFT = 0x9E3779B97F4A7C15, 44

Cells = tuple[list[int], list[int]]  # how many digests a cell holds, and their bitwise sum


def pieces(part: bytes) -> list[bytes]:
    """A long sentence in pieces whose ends depend on the bytes before them, so that an edit changes only those around it.

    A piece ends behind a blank, or between any two characters where there has been no blank for a while.
    """
    codes = np.frombuffer(part, np.uint8)
    mixed = np.zeros(len(codes), np.uint64)
    for back in range(_NEAR):
        weight = np.uint64(_MIX * (2 * back + 1) ** 5 % 2 ** 64)
        mixed[back:] += (codes[:len(codes) - back].astype(np.uint64) + np.uint64(1)) * weight
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(_MIX) >> np.uint64(58)
    blanks = np.concatenate([[0], np.cumsum(codes == 32)])
    apart = np.ones(len(codes), bool)
    apart[64:] = blanks[65:] > blanks[1:-64]
    whole = np.append(codes[1:] & 0xC0 != 0x80, True)  # the next byte begins a character
    ends = np.flatnonzero(np.where(apart, (codes == 32) & (mixed < 8), whole & (mixed < 1))) + 1
    cuts = [0]
    for end in [*ends.tolist(), len(part)]:
        while end - cuts[-1] > _LONGEST:
            cut = cuts[-1] + _LONGEST
            while not whole[cut - 1]:
                cut -= 1
            cuts.append(cut)
        if end - cuts[-1] >= _SHORTEST or end == len(part):
            cuts.append(end)
    return [part[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def digests(text: str) -> list[int]:
    """One digest for each paragraph, sentence of a longer one, or piece of a long sentence.

    A repeated one gets a new digest each time.
    """
    parts = [part for part in _SENTENCE.split(text.encode()) if part]
    if any(len(part) > LONG for part in parts):
        parts = [piece for part in parts for piece in (pieces(part) if len(part) > LONG else (part,))]
    if len(set(parts)) == len(parts):
        keys = [xxhash.xxh64_intdigest(part) >> _CHECK for part in parts]
    else:
        seen: Counter = Counter()
        keys = []
        for part in parts:
            keys.append(xxhash.xxh64_intdigest(part, seed=seen[part]) >> _CHECK)
            seen[part] += 1
    return [key << _CHECK | key * _MIX >> _SHIFT & _LOW for key in keys]


def sketch(items: list[int], cells: int = CELLS) -> Cells:
    """The table of a set of digests, each in one cell of every third of the table."""
    third, counts, sums = cells // 3, [0] * cells, [0] * cells
    for digest in items:
        for place in (digest % third, third + (digest >> 20) % third, 2 * third + (digest >> 40) % third):
            counts[place] += 1
            sums[place] ^= digest
    return counts, sums


def peel(a: Cells, b: Cells) -> tuple[list[int], list[int]] | None:
    """The digests only in ``a`` and only in ``b``, or None if too many differ for the size of the tables.

    About one cell in a million holds several digests that look like one.  Such
    a digest mostly belongs elsewhere and is passed over; what it spoils
    otherwise shows in the end, and larger tables then settle it.
    """
    counts, sums = [x - y for x, y in zip(a[0], b[0])], [x ^ y for x, y in zip(a[1], b[1])]
    third, found = len(counts) // 3, ([], [])
    waiting = [place for place, count in enumerate(counts) if count == 1 or count == -1]
    while waiting:
        place = waiting.pop()
        side, digest = counts[place], sums[place]
        if (side == 1 or side == -1) and (digest >> _CHECK) * _MIX >> _SHIFT & _LOW == digest & _LOW:
            places = (digest % third, third + (digest >> 20) % third, 2 * third + (digest >> 40) % third)
            if place not in places:  # the sum of several digests that passes for one by chance
                continue
            found[side < 0].append(digest)
            if len(found[0]) + len(found[1]) > len(counts):
                return None
            for other in places:
                counts[other] -= side
                sums[other] ^= digest
                waiting.append(other)
    if any(counts) or any(sums) or not set(found[0]).isdisjoint(found[1]):
        return None
    return found


def difference(a: list[int], b: list[int], tables: tuple[Cells, Cells] | None = None) -> tuple[list[int], list[int]]:
    """The digests only in ``a`` and only in ``b``, from ``tables`` where these are large enough."""
    cells = CELLS
    tables = tables or (sketch(a), sketch(b))
    while (found := peel(*tables)) is None:
        cells *= 4
        tables = sketch(a, cells), sketch(b, cells)
    return found


def fingerprint(table: Cells) -> str:
    """A table as text of fixed length."""
    counts, sums = table
    return b64encode(pack(f"<{len(counts)}H{len(sums)}Q", *(count & 0xFFFF for count in counts), *sums)).decode()


def _compared(texts: Sequence[str | None]) -> list:
    """The fingerprint of the first text; for each other its fingerprint, what it lacks and adds, and the likeness."""
    own = digests(texts[0] or "")
    table = sketch(own)
    out = [fingerprint(table)]
    for text in texts[1:]:
        theirs = digests(text or "")
        their_table = sketch(theirs)
        removed, added = difference(own, theirs, (table, their_table))
        both = len(own) + len(theirs)
        near = 1 - (len(removed) + len(added)) / both if both else 1.0
        out += [fingerprint(their_table), removed, added, near]
    return out


def compare_batches(batches: Iterable[pa.RecordBatch], others: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """:func:`compare_versions` for Arrow batches, a few rows at a time, for use within another step in Python."""
    digest_list = pa.list_(pa.uint64())
    names = ["fingerprint", *[f"{part}_{name}" for name in others for part in ("fingerprint", "removed", "added", "near")]]
    kinds = [pa.string(), *[pa.string(), digest_list, digest_list, pa.float64()] * len(others)]
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            rows = map(_compared, zip(*(batch.column(name).to_pylist() for name in ("text", *others))))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            columns = [c.view(pa.list_(pa.int64())) if c.type == digest_list else c for c in columns]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", *names])


def compared_schema(others: Sequence[str]) -> str:
    """The columns of a comparison after ``doc_id``."""
    own = "fingerprint_{0} string, removed_{0} array<long>, added_{0} array<long>, near_{0} double"
    return ", ".join(["fingerprint string", *[own.format(name) for name in others]])


def compare_versions(docs: DataFrame, others: Sequence[str]) -> DataFrame:
    """Compare the ``text`` of each row with the texts in the columns ``others``.

    Returns ``doc_id``, ``fingerprint``, and for each other text its
    ``fingerprint_*``, the digests of paragraphs ``removed_*`` and ``added_*``
    on the way to it, and ``near_*``: the share of paragraphs of both that they
    have in common, 1 if neither has any.  A null text counts as empty.
    """
    docs = docs.select("doc_id", "text", *others)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda batches: compare_batches(batches, others), f"doc_id {kind}, {compared_schema(others)}")
