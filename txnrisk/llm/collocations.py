"""Find phrases whose words belong together, from the counts of all phrases of a language.

Every word starts a suffix: itself and the words after it, up to the longest
phrase.  Suffixes that repeat within some texts travel once, with their number.
They are routed by their leading words to ranges, so that equal phrases meet
and a frequent word spreads over as many ranges as it needs.  A task takes its
range in blocks of neighbours, whose size does not depend on that of the range.
In each block a multikey quicksort splits pointers to the suffixes in three at
one word after the other.  The suffixes equal to the pivot are the occurrences
of a phrase, and a part too small to hold a frequent one is abandoned at once.
Only a phrase at the edge of a block can go on in the next one; such counts are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text import in_groups
from txnrisk.session import materialize

_BREAKS = ".,;:!?\n\x0b\x0c\r"
_BLANKS = " \t"
_AT_ONCE = 2_000_000  # bytes of text whose suffixes are put together before they travel
_KIND = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces of text
_KIND[[ord(c) for c in _BLANKS]] = 1
_KIND[[ord(c) for c in _BREAKS]] = 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _codes(letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Words as numbers in their order, and the words by number; ``letters`` holds one word after the other."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters))])
    words = words.dictionary_encode()
    order = pc.array_sort_indices(words.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return rank[words.indices.to_numpy()], words.dictionary.take(order)


def _suffixes(langs: list[str], texts: list[str], most_words: int) -> pa.RecordBatch:
    """``suffix`` (language and words, with a blank after each but the last) and how often it stands in the texts.

    A suffix that ends before it has all its words has nothing in their places.
    """
    plain = [f"{text}\n".encode() for text in texts]
    data = _LOWER[np.frombuffer(b"".join(plain), np.uint8)]
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return pa.record_batch([pa.array([], pa.string()), pa.array([], pa.int64())], names=["suffix", "times"])
    codes, words = _codes(data[inside], sizes)
    words = pa.concat_arrays([pa.array([b""]), words])
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    lang_names, own_lang = np.unique(langs, return_inverse=True)
    document = np.searchsorted(np.cumsum([len(text) for text in plain]), starts, side="right")
    columns, present = [own_lang[document]], np.ones(len(starts), bool)
    for step in range(most_words):
        following = np.zeros(len(starts), np.int64)
        following[:len(starts) - step] = codes[step:] + 1
        if step:
            present = present & (np.concatenate([piece[step:], np.full(min(step, len(piece)), -1)]) == piece)
        columns.append(np.where(present, following, 0))
    keys, room = [], 1  # few columns sort faster, so each key takes as many as fit
    for column in columns:
        size = int(column.max()) + 1
        if keys and room * size < 1 << 62:
            keys[-1], room = keys[-1] * size + column, room * size
        else:
            keys.append(column)
            room = size
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new |= np.diff(key[order], prepend=-1) != 0
    first = np.flatnonzero(new)
    rows = order[first]
    fields = [pa.array(lang_names.tolist(), pa.binary()).take(pa.array(columns[0][rows]))]
    fields += [words.take(pa.array(column[rows])) for column in columns[1:]]
    suffix = pc.binary_join_element_wise(*fields, b" ").cast(pa.string())
    return pa.record_batch([suffix, pa.array(np.diff(first, append=len(order)))], names=["suffix", "times"])


def frequent_prefixes(columns: list[np.ndarray], times: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """A row, length and count of each prefix that at least ``least`` rows share, by multikey quicksort.

    Row i has the keys ``column[i]`` and stands for ``times[i]`` equal rows.
    A prefix ends before a key of 0.
    """
    found, parts = [], [(np.arange(len(times)), 0)]
    while parts:
        rows, at = parts.pop()
        if len(rows) < least and times[rows].sum() < least:
            continue
        keys = columns[at][rows]
        pivot = keys[len(keys) // 2]
        parts += [(rows[keys < pivot], at), (rows[keys > pivot], at)]
        equal = rows[keys == pivot]
        count = int(times[equal].sum())
        if pivot and count >= least:
            found.append((int(equal[0]), at + 1, count))
            if at + 1 < len(columns):
                parts.append((equal, at + 1))
    return found


def _blocks(batches, size: int):
    """Neighbouring suffixes as tables of about ``size`` bytes."""
    block, held = [], 0
    for part in (part for batch in batches for part in in_groups(batch, "suffix", size)):
        block.append(part)
        held += part.nbytes
        if held >= size:
            yield pa.Table.from_batches(block)
            block, held = [], 0
    if block:
        yield pa.Table.from_batches(block)


def _count_block(suffixes: pa.Table, least: int) -> pa.RecordBatch:
    """The frequent phrases of a block of suffixes, and those at its edges whatever their count."""
    text, times = suffixes["suffix"].combine_chunks(), suffixes["times"].to_numpy()
    lowest, highest = (pc.index(text, value).as_py() for value in pc.min_max(text).as_py().values())
    data = np.frombuffer(pc.binary_join_element_wise(text, "", "\n").buffers()[2], np.uint8)  # a line for each suffix
    between = (data == 32) | (data == 10)
    ends = np.flatnonzero(between)
    codes, names = _codes(data[~between], np.diff(ends, prepend=-1) - 1)
    codes = codes.reshape(len(text), -1)
    if names[0].as_py():  # 0 is for places without a word
        codes, names = codes + 1, pa.concat_arrays([pa.array([b""]), names])
    columns = list(np.ascontiguousarray(codes.T))
    edge = {}
    for row in (lowest, highest):
        same = np.ones(len(times), bool)
        for length, column in enumerate(columns, start=1):
            if not column[row]:
                break
            same &= column == column[row]
            edge[tuple(codes[row, :length])] = row, length, int(times[same].sum())
    found = [f for f in frequent_prefixes(columns, times, least) if tuple(codes[f[0], :f[1]]) not in edge]
    found += edge.values()
    texts = [text[row].as_py().split(" ")[:length] for row, length, _ in found]
    return pa.record_batch([pa.array([words[0] for words in texts]), pa.array([" ".join(words[1:]) for words in texts]),
                            pa.array([length - 1 for _, length, _ in found], pa.int32()),
                            pa.array([count for *_, count in found], pa.int64())], names=["lang", "phrase", "words", "count"])


def count_phrases(docs: DataFrame, most_words: int = 4, least: int = 30, per_task: int = 16_000_000,
                  block_size: int = 8_000_000) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases that stand at least ``least`` times in a language.

    Phrases do not reach over punctuation or line ends, and A to Z count as
    a to z.  The empty phrase has the number of all words.  A null text is
    empty, a null language is ``und``.  Rows that repeat count each time.  A
    task sorts the suffixes of about ``per_task`` characters, for which Spark
    uses disk where memory is short, and counts ``block_size`` bytes of them at a time.
    """
    # in this form a language holds no blank and is never empty, so it can lead the words of a suffix
    docs = docs.select(F.concat(F.lit("."), F.url_encode(F.coalesce("lang", F.lit("und")))).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def suffixes(batches):
        for group in (group for batch in batches for group in in_groups(batch, "text", _AT_ONCE)):
            yield _suffixes(group.column("lang").to_pylist(), group.column("text").to_pylist(), most_words)

    def counted(batches):
        for block in _blocks(batches, block_size):
            yield _count_block(block, least)

    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = docs.mapInArrow(suffixes, "suffix string, times long").repartitionByRange(1 + characters // per_task, "suffix")
    counts = ranges.sortWithinPartitions("suffix").mapInArrow(counted, "lang string, phrase string, words int, count long")
    return (counts.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
            .withColumn("lang", F.url_decode(F.expr("substring(lang, 2)"))))


def _scored(counts: DataFrame) -> DataFrame:
    """``score``, ``l`` and ``r`` of each phrase of several words at the cut where its parts belong together least."""
    part = counts.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("count").alias("times"))
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"),
                                            F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"),
                             "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(part, (F.col("lang") == F.col("of")) & (F.col(side) == F.col("part"))).drop("of", "part", side)
        cuts = cuts.withColumnRenamed("times", name)
    # decimals, since the product can pass 64 bits
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _inner(counts: DataFrame, most_words: int) -> DataFrame:
    """``of``, ``part`` and ``longest``: how often the most frequent longer phrase around a phrase stands."""
    parts = [F.when(F.col("words") >= start + size, F.array_join(F.slice("split", start + 1, size), " "))
             for size in range(2, most_words) for start in range(most_words - size + 1)]
    sizes = [size for size in range(2, most_words) for _ in range(most_words - size + 1)]
    inner = [F.when(F.col("words") > size, part) for size, part in zip(sizes, parts)]
    return (counts.where("words > 2").withColumn("split", F.split("phrase", " "))
            .select(F.col("lang").alias("of"), F.explode(F.array_compact(F.array(*inner))).alias("part"), "count")
            .groupBy("of", "part").agg(F.max("count").alias("longest")))


def collocations(docs: DataFrame, most_words: int = 4, least: int = 30, share: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase that stands ``a`` times is cut in two parts that stand ``l`` and
    ``r`` times; ``score`` is a million times its share of the mean of both, at the
    cut where it is lowest.  A phrase goes if a longer one around it stands at
    least ``share`` percent as often.  ``n`` counts all words of the language.
    Ties go to the more frequent phrase, then to the first in byte order.  See
    :func:`count_phrases` for odd rows.
    """
    counts = materialize(count_phrases(docs, most_words, least))
    found = _scored(counts)
    if most_words > 2:
        inside = (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")) & (
            F.col("longest").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * share)
        found = found.join(_inner(counts, most_words), inside, "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each part of a language first, so that no task sorts a whole language
    found = found.withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for groups in (["lang", "bucket"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(
            F.col("rank") <= best)
    total = counts.where("words = 0").select(F.col("lang").alias("of"), F.col("count").alias("n"))
    return found.join(total, F.col("lang") == F.col("of")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
