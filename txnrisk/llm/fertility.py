"""Keep documents that a public tokeniser reads like other text in their language.

A tokeniser needs few tokens for ordinary text.  Garbled, shouted or
mislabelled text breaks into short tokens and pieces of characters, and
boilerplate repeats the same ones.  Three measures show this: characters per
token, the share of tokens that are only part of a character, and the entropy
of the tokens.  All documents of a language together set the band that is
normal for each.  Plain word rules reject hopeless texts beforehand.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.packing import load_vocabulary, token_ids
from txnrisk.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 128
MEASURES = ("chars_per_token", "fragment_share", "token_entropy")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

BROADCAST_LANGUAGES = 10_000


def word_counts(text: str, run: int = 5) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in runs of five that come twice or more.

    Words are separated by ASCII blanks.
    """
    words = text.encode().split()
    blanks = sum(map(text.count, "\t\n\x0b\x0c\r "))
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip("\t\x0b\x0c\r "):
            seen.add(line)
    runs = list(zip(*(words[i:] for i in range(run))))
    repeated = 0
    if len(set(runs)) < len(runs):
        times = Counter(runs)
        starts = np.fromiter((times[r] > 1 for r in runs), bool, len(runs))
        repeated = int(np.convolve(starts, np.ones(run, int)).astype(bool).sum())
    return len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), repeated_lines, repeated


def _fragments(vocabulary: str) -> np.ndarray:
    """For each token id, whether its bytes are not whole characters."""

    def broken(token: bytes) -> bool:
        try:
            token.decode()
            return False
        except UnicodeDecodeError:
            return True

    encoding = load_vocabulary(vocabulary)
    ids = np.zeros(encoding.n_vocab, bool)
    for token in encoding.token_byte_values():
        ids[encoding.encode_single_token(token)] = broken(token)
    return ids


def token_measures(ids: np.ndarray, chars: int, fragments: np.ndarray) -> tuple[float, float, float | None]:
    """Characters per token, share of fragments, and mean entropy of ``WINDOW`` tokens in a row, 1 if all differ.

    Windows make long and short texts comparable.  The last one may be shorter
    and counts by its length; a text without tokens has no entropy.
    """
    n = len(ids)
    if not n:
        return 0.0, 0.0, None
    cells, times = np.unique(np.arange(n) // WINDOW * len(fragments) + ids, return_counts=True)
    size = np.minimum(WINDOW, n - cells // len(fragments) * WINDOW)
    # a token alone in the last window has no other to differ from
    parts = np.where(size > 1, -times * np.log(times / size) / np.log(np.maximum(size, 2)), 1.0)
    return chars / n, float(fragments[ids].mean()), float(parts.sum() / n)


def measure(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``lang``, the word counts, ``n_tokens`` and the three measures of each document.

    A null text counts as empty.
    """

    def measured(batches):
        known, fragments = load_vocabulary(vocabulary), _fragments(vocabulary)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = np.array([word_counts(text) for text in texts], np.int64).reshape(-1, len(_COUNTS))
            ids = [np.array(token_ids(known, text, special=False), np.int64) for text in texts]
            values = [token_measures(own, len(text), fragments) for own, text in zip(ids, texts)]
            columns = [batch.column("doc_id"), batch.column("lang"), *map(pa.array, counts.T),
                       pa.array(list(map(len, ids)), pa.int64()),
                       *[pa.array([own[m] for own in values], pa.float64()) for m in range(len(MEASURES))]]
            yield pa.record_batch(columns, names=["doc_id", "lang", *_COUNTS, "n_tokens", *MEASURES])

    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = [f"{name} long" for name in (*_COUNTS, "n_tokens")] + [f"{name} double" for name in MEASURES]
    return docs.mapInArrow(measured, ", ".join([f"doc_id {kind}, lang string", *columns]))


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def bands(measured: DataFrame, prior_documents: int = 50) -> DataFrame:
    """``lang`` and the quartiles of each measure, as an array of two.

    The quartiles of a language are drawn towards those of all languages
    together, which weigh as much as ``prior_documents`` of its own usable
    documents.  Documents without a language take the common ones.
    """
    usable = measured.where(~base_failed())

    def quartiles(rows):
        return rows.agg(F.count(F.lit(1)).alias("n"),
                        *[F.percentile_approx(m, [0.25, 0.75], 10_000).alias(m) for m in MEASURES])

    whole = quartiles(usable).select(*[F.col(m).alias(f"all_{m}") for m in MEASURES])
    own = quartiles(usable.where("lang is not null").groupBy("lang")).withColumnRenamed("lang", "named")
    both = measured.select("lang").distinct().join(own, F.col("lang") == F.col("named"), "left").join(F.broadcast(whole))
    own_share = F.coalesce(F.col("n") / (F.col("n") + prior_documents), F.lit(0.0))

    def usual(measure):
        return F.array(*[F.coalesce(F.col(measure)[i] * own_share, F.lit(0.0)) + F.col(f"all_{measure}")[i] * (1 - own_share)
                         for i in range(2)])

    return both.select("lang", *[usual(m).alias(f"usual_{m}") for m in MEASURES])


def judge(docs: DataFrame, vocabulary: str, width: float = 4.0) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    ``kept`` is false if the word rules fail or a measure lies outside the
    band of the document's language.  A band reaches beyond the quartiles by
    ``width`` times their distance, and further for texts of few tokens, whose
    measures vary more.  Repeated rows are judged alike.  The bands are broadcast
    if there are at most ``BROADCAST_LANGUAGES``, so that the documents of a
    common language need not meet.
    """
    measured = materialize(measure(docs, vocabulary))
    usual = materialize(bands(measured).withColumnRenamed("lang", "named"))
    if usual.count() <= BROADCAST_LANGUAGES:
        usual = F.broadcast(usual)
    normal = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"usual_{m}")[0], F.col(f"usual_{m}")[1]
        reach = (width * (high - low) + 0.03) * (1 + 8 / F.sqrt(F.greatest("n_tokens", F.lit(1))))
        normal &= F.coalesce(F.col(m).between(low - reach, high + reach), F.lit(True))
    return measured.join(usual, F.col("lang").eqNullSafe(F.col("named")), "left").select(
        "doc_id", *_COUNTS, base_failed().alias("base_failed"), (~base_failed() & normal).alias("kept"), *MEASURES)
