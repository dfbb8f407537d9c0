"""From raw documents to packed training sequences.

``STAGES`` names the stages in order.  Each takes the documents that its
predecessor kept and returns them in the same columns, except for the last,
which returns the layout of the packed sequences.  :func:`run` writes every
result as Parquet and reads it again, so a stage that fails can start anew from
files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import line_dedup, mixing, packing, simhash, toxicity
from txnrisk.llm.text import read_table
from txnrisk.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model, threshold=0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines that others keep; ``n_chars`` follows the text."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select("row.*")
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, once."""
    return simhash.one_of_each_group(docs, simhash.near_duplicates(docs, shingle=4, distance=4))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.replicate(docs, mixing.repetition_rates(docs)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(docs, vocabulary).drop("ids")
    return packing.pack(pieces).select("item.*", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``data_dir``; each result goes to a new folder of this run."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{job_dir(spark, 'corpus_pipeline', data_dir)}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
