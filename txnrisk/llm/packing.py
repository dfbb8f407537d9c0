"""Pack tokenised documents into training sequences of a fixed length.

Pieces are dealt evenly over partitions, and every partition packs its own by
best fit.  Sequences that are nearly full are done.  The rest meet again in
ever fewer partitions, each now a single item, until they all have met in one
partition or a round joins none.  A task holds a bounded number of items at
any time, and token ids never take part: packing needs lengths alone.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import materialize

# The published split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ITEMS_PER_TASK = 200_000


END_OF_TEXT = "<|endoftext|>"
# White space as the split pattern means it; longer runs than this overflow the pattern's stack.
_LONG_RUN = 100_000
_BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{%d,}" % _LONG_RUN)


@lru_cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its rank file, with the end-of-text token after its ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(vocabulary: tiktoken.Encoding, text: str, special: bool = True) -> list[int]:
    """The token ids of a text of any length; unless ``special``, the end-of-text string is ordinary text."""

    def encode(part: str) -> list[int]:
        return vocabulary.encode(part, allowed_special="all") if special else vocabulary.encode_ordinary(part)

    if len(text) < _LONG_RUN:
        return encode(text)
    ids, at = [], 0
    for run in _BLANKS.finditer(text):
        # the last blank of a run belongs to what follows, if that is a word
        word = run.end() < len(text) and not (special and text.startswith(END_OF_TEXT, run.end()))
        end = run.end() - word
        ids += encode(text[at:run.start()]) + vocabulary._encode_single_piece(text[run.start():end])
        at = end
    return ids + encode(text[at:])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32 bit) of each piece.

    A document is its token ids and ``end_id``; a null text counts as empty.
    Rows that repeat are cut alike, and other columns are ignored.
    One longer than ``capacity`` is cut into full pieces, before which a
    shorter piece takes the rest.  ``vocabulary`` is the path of a rank file
    that every executor can read.
    """

    def cut(batches):
        known = load_vocabulary(vocabulary)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array(token_ids(known, text or "") + [end_id], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip((0, *ends), ends)):
                    rows.append((at, piece, start, end - start, ids[start:end].tobytes()))
            at, piece, start, length, ids = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                   pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin gets: longest first, each where least room is left over."""
    bins, offsets, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin with room r exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = target, fill[target]
        fill[target] += length
        room -= length
        if room:
            by_room.setdefault(room, []).append(target)
            rooms |= 1 << room
    return bins, offsets, np.array(fill, np.int64)


def _fit_blocks(batches, capacity: int):
    """Pack the items of a partition block by block: adds ``bin``, ``offset`` and ``fill``."""

    def packed(block):
        table = pa.Table.from_batches(block).combine_chunks()
        bins, offsets, fill = best_fit(table.column("length").to_numpy(), capacity)
        table = table.append_column("bin", pa.array(bins + base)).append_column("offset", pa.array(offsets))
        return table.append_column("fill", pa.array(fill[bins])).to_batches(), len(fill)

    base, block, rows = TaskContext.get().partitionId() << 40, [], 0
    for batch in batches:
        block.append(batch)
        rows += batch.num_rows
        if rows >= ITEMS_PER_TASK:
            done, used = packed(block)
            yield from done
            base, block, rows = base + used, [], 0
    if rows:
        yield from packed(block)[0]


def _deal(items: DataFrame, rows: int) -> DataFrame:
    return items.repartition(max(1, -(-rows // ITEMS_PER_TASK)))


def pack(items: DataFrame, capacity: int = 2048, nearly_full: float = 0.99) -> DataFrame:
    """``item`` (a struct of all columns), ``sequence_id`` and ``offset`` for each row of ``items``.

    ``length`` lies between 1 and ``capacity``.  The items of a sequence
    follow each other without gaps from offset 0.
    """
    items = materialize(items.select(F.struct("*").alias("item"), F.col("length").cast("long").alias("length")))
    kind = items.schema["item"].dataType.simpleString()
    placed = materialize(_deal(items, items.count()).mapInArrow(
        lambda batches: _fit_blocks(batches, capacity),
        f"item {kind}, length long, bin long, offset long, fill long"))

    # One row for each sequence with room: how full it is, and the bins it is made of with their offsets.
    part = "array<struct<bin:bigint,shift:bigint>>"
    room = F.col("length") < capacity * nearly_full
    open_bins = placed.where("offset = 0").select(
        F.col("fill").alias("length"), F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("parts"))
    open_bins, done, left = materialize(open_bins.where(room)), [], None
    while (count := open_bins.count()) > 1 and count != left:
        fitted = _deal(open_bins, count).mapInArrow(
            lambda batches: _fit_blocks(batches, capacity),
            f"length long, parts {part}, bin long, offset long, fill long")
        moved = F.transform("parts", lambda p: F.struct(p["bin"].alias("bin"), (p["shift"] + F.col("offset")).alias("shift")))
        joined = materialize(fitted.withColumn("parts", moved).groupBy("bin").agg(
            F.max("fill").alias("length"), F.flatten(F.collect_list("parts")).alias("parts")).drop("bin"))
        done.append(joined.where(~room))
        open_bins, left = joined.where(room), count
        if count <= ITEMS_PER_TASK:
            break
    for sequences in done:
        open_bins = open_bins.union(sequences)
    moves = (open_bins.where(F.size("parts") > 1)
             .select(F.array_min("parts.bin").alias("sequence_id"), F.explode("parts").alias("part"))
             .select("sequence_id", F.col("part.bin").alias("bin"), F.col("part.shift").alias("shift")))
    return placed.join(moves, "bin", "left").select(
        "item", F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
