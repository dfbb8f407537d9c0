"""Remove lines that many documents share, keeping each in one document.

Line hashes are range-partitioned together with their document, so a line that
a third of all documents share is spread over many tasks.  Every range reduces
its sorted run to one row per line and document, then to one count per line;
only the counts meet again.  The reduced rows are stored, since both the counts and
the lines to drop come from them.  The few lines that very many documents hold are
broadcast to them, so that no task gets all documents of a line.  The result is a sparse keep bitmap per document:
no text moves until a caller applies the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import BLANKS, join_uneven, lower_ascii, text_of
from txnrisk.session import materialize


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def keep_bitmaps(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``doc_id`` and ``dropped``, for each document that loses a line.

    Lines are compared without blanks at their ends and without regard to the
    case of A to Z.  A line of at least ``min_length`` code points that at
    least ``min_documents`` documents hold stays only in the one with the
    largest ``doc_id``, as often as it stands there.  ``dropped`` maps the
    number of a word of 64 lines to the bits of the lines to drop; a word that
    keeps all its lines is left out.

    A ``doc_id`` stands for one text: repeated rows count once and share a
    bitmap.  Rows without a ``doc_id`` neither count nor lose lines.
    """
    line = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(_lines(text_of())).alias("position", "line"))
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    keyed = (line.select("doc_id", "position", key.alias("key"))
             .where(F.length("key") >= min_length)
             .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"),
                     "doc_id", "position"))
    held = materialize(keyed.repartitionByRange("hash", "hash2", "doc_id")
                       .groupBy("hash", "hash2", "doc_id").agg(F.collect_set("position").alias("positions")))
    shared = materialize(held.groupBy("hash", "hash2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
                         .where(F.col("documents") >= min_documents))
    lost = (join_uneven(held, shared, ["hash", "hash2"], "documents", held.count()).where(F.col("doc_id") < F.col("keeper"))
            .select("doc_id", F.explode("positions").alias("position")))
    words = (lost.repartition("doc_id")
             .groupBy("doc_id", F.shiftright("position", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, position & 63)")).alias("bits")))
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``row`` (the document with its remaining text), ``n_lines`` and ``n_dropped``.

    An empty or null text is one empty line.  The other columns of the
    document stay inside ``row``, whatever their names.
    """
    whole = docs.select(F.struct("*").alias("row"))
    bitmaps = bitmaps.select(F.col("doc_id").alias("id"), "dropped")
    joined = whole.join(bitmaps, F.col("row.doc_id") == F.col("id"), "left")
    lines = _lines(text_of("row.text"))

    def kept(_, position):
        bits = F.coalesce(F.element_at("dropped", F.shiftright(position, 6)), F.lit(0).cast("long"))
        return F.getbit(bits, position.bitwiseAND(63)) == 0

    joined = joined.select("row", F.size(lines).alias("n_lines"),
                           F.when(F.col("dropped").isNotNull(), F.filter(lines, kept)).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return joined.select(
        F.col("row").withField("text", text).alias("row"), F.col("n_lines").cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"))
