"""The operators applied with production settings: ``job(spark, data_dir) -> DataFrame``.

Each job reads ``documents`` (``doc_id``, ``text``, ...) and, where it learns
something, ``labels`` as Parquet tables under ``data_dir``.  Results carry
digests instead of texts, so that they stay small beside their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, collocations, fertility, line_dedup, mixing, packing, pii, quality, secret_scan, simhash, toxicity
from txnrisk.llm.labels import held_out
from txnrisk.llm.text import read_table, span_list, text_of


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document has and loses because other documents hold them, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(text_of("row.text"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated or left out so that sources weigh as the square root of their length, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.replicate(docs, mixing.repetition_rates(docs)).select("row.*", "copy")


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens.

    ``vocabulary`` is a rank file; by default the one of 50,257 tokens in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or _vocabulary("byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("item.*", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, the verdict at one half, and its toxic passages."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the kinds that their form proves, a digest of those, and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    sure = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))

    def of(kind):
        return F.filter("spans", lambda s: s["kind"] == kind)

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(sure), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text, and the verdict at 0.3, which loses few good ones."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scores = quality.score(docs, quality.fit(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokeniser_fit(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word counts and tokeniser measures of each document, and whether they are normal for its language.

    ``vocabulary`` is a rank file; by default the one for many languages in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or _vocabulary("byte_bpe_multi_50k.tiktoken")
    return fertility.judge(read_table(spark, data_dir, "documents"), vocabulary)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by rule, a digest of what the rules find, and all spans.

    ``network_used`` is false where the documents held too few examples to train the network.
    """
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit(docs)
    found = secret_scan.find_secrets(docs, model)

    def of(kind):
        return F.filter("spans", lambda s: s["kind"] == kind)

    by_rule = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.RULES],
                        F.sha2(span_list(by_rule), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
                        F.lit(model is not None).alias("network_used"))


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of its token ids and of the text they decode to.

    ``vocabulary`` is a vocabulary file; by default the one of 50,257 tokens in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or _vocabulary("byte_bpe_50k.json")
    tokens = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    tokens = tokens.withColumns({"n_tokens": F.expr("octet_length(ids) div 4"), "ids_sha256": F.sha2("ids", 256)})
    return bpe.decode(tokens, vocabulary).select("doc_id", "n_tokens", "ids_sha256",
                                                 F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two to four words in each language whose parts belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), most_words=4, least=30, share=80, best=2000)
