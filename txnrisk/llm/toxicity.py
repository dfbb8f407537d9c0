"""Find toxic passages and score documents by them.

Words and their stems get log-odds between toxic and other labelled documents,
with a Dirichlet prior that expects no difference; a word that
is not known counts as its longest known stem.  Scripts without blanks between
words give overlapping runs of two or three characters instead, and a pictograph
is a word of its own.  In a document, the
passages whose words add up to most are found in one linear scan.  How high
such a sum rises by chance follows an extreme-value distribution, which turns
each sum into evidence that is comparable between short and long documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.labels import fit_logistic, training_sample

# ASCII letters stay and so does anything beyond ASCII that is no punctuation; the rest separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _beyond_ascii(*kinds: str) -> str:
    """The characters beyond ASCII of some general categories, as the ranges of a character class."""
    found = [c for c in range(128, 0x20000) if unicodedata.category(chr(c)).startswith(kinds)]
    starts = [c for c, before in zip(found, [-1, *found]) if c != before + 1]
    ends = [c for c, after in zip(found, [*found[1:], -1]) if c != after - 1]
    return "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))


_BREAKS = re.compile(f"[{_beyond_ascii('P', 'Z', 'Cc', 'Sm', 'Sc')}\u200b]")
_SIGNS = _beyond_ascii("So")
_PAIRS = ("\u3005-\u3007\u3041-\u30ff\u3105-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
          "\U00020000-\U000323af")  # Chinese, Japanese
_TRIPLES = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\uaa60-\uaa7f"  # Thai, Lao, Burmese, Khmer, Tai
_UNSPACED = re.compile(f"[{_PAIRS}{_TRIPLES}{_SIGNS}]")
_WORD = re.compile("(?:[!-~]++|[^ -~" + _PAIRS + _TRIPLES + _SIGNS + "])++"
                   f"|(?P<pairs>[{_PAIRS}]+)|(?P<triples>[{_TRIPLES}]+)|[{_SIGNS}]")
_RUNS = {"pairs": 2, "triples": 3}
PRIOR = 1.0  # documents added to the count of each word, split between the classes by their size
SURE = 2.58
OTHER_WORD = -0.1
STEMS = (8, 7, 6)  # characters
_REMEMBERED = 300_000
PASSAGES = "passages array<struct<start:int,end:int,evidence:double>>"


@dataclass
class ToxicityModel:
    """``words`` holds log-odds; any other word counts ``other``.  A sum s in n words has evidence
    ``rate * s - log(scale * n)``; ``intercept`` and ``slope`` turn a document's evidence into a probability."""

    words: dict[bytes, float]
    other: float
    rate: float = 1.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (start, end, sum) of a sequence, in linear time.

    A run qualifies if no run inside it scores as much and no longer run
    around it has that property.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[tuple] = []  # start, end, total before and after, place of the last earlier run that starts lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, total[at], total[at + 1]
        earlier = len(runs) - 1
        while earlier >= 0:
            while earlier >= 0 and runs[earlier][2] >= low:
                earlier = runs[earlier][4]
            if earlier < 0 or runs[earlier][3] >= high:
                break
            start, _, low, _, before = runs[earlier]
            del runs[earlier:]
            earlier = before
        runs.append((start, at + 1, low, high, earlier))
    return [(start, end, float(high - low)) for start, end, low, high, _ in runs]


def _plain(text: str) -> bytes:
    """The text in lower case with nothing but blanks between its words."""
    low = text.lower()
    if len(low) != len(text):  # a few letters become two, which would shift what follows
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not low.isascii() and (breaks := _BREAKS.findall("".join(set(low)))):  # such a class is slow on every character
        low = low.translate(dict.fromkeys(map(ord, breaks), " "))
    return low.encode().translate(_LETTERS)


def _spans(plain: str) -> list[tuple[int, int]]:
    """Where the words of a plain text stand."""
    spans = []
    for match in _WORD.finditer(plain):
        start, end = match.span()
        size = min(end - start, _RUNS.get(match.lastgroup, end - start))
        spans += [(at, at + size) for at in range(start, end - size + 1)]
    return spans


def _words(plain: bytes) -> list[bytes]:
    """The words of a plain text."""
    if plain.isascii() or not _UNSPACED.search("".join(set(text := plain.decode()))):
        return plain.split()
    return [text[start:end].encode() for start, end in _spans(text)]


def _stems(word: bytes) -> list[bytes]:
    """The stems of a word, longest first; a mark keeps them apart from whole words."""
    if word.isascii():
        return [word[:n] + b"~" for n in STEMS if len(word) > n]
    text = word.decode()
    return [text[:n].encode() + b"~" for n in STEMS if len(text) > n]


class WordScores(dict):
    """The score of any word under a model, looked up once for each word while there is room."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        known = self.model.words
        found = next((known[unit] for unit in (word, *_stems(word)) if unit in known), self.model.other)
        if len(self) < _REMEMBERED:
            self[word] = found
        return found

    def of(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text with its words apart, and their scores."""
        plain = _plain(text)
        words = _words(plain)
        return plain, np.fromiter(map(self.__getitem__, words), float, len(words))


def toxic_passages(words: WordScores, text: str) -> list[dict]:
    """The significant passages of a text: code points from ``start`` to ``end``, and their evidence."""
    model = words.model
    plain, scores = words.of(text)
    chance = np.log(model.scale * max(1, len(scores)))
    found = [(a, b, model.rate * s - chance) for a, b, s in maximal_segments(scores) if model.rate * s > chance]
    if not found:
        return []
    spans = _spans(plain.decode())
    return [{"start": spans[a][0], "end": spans[b - 1][1], "evidence": float(e)} for a, b, e in found]


def _evidence(model: ToxicityModel, words: int, sums: list[float]) -> float:
    chance = np.log(model.scale * max(1, words))
    return float(np.log1p(sum(max(0.0, model.rate * s - chance) for s in sums)))


def _word_counts(sample: DataFrame) -> DataFrame:
    """``word`` (or stem), and in how many toxic and other documents it stands."""

    def counted(batches):
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(_words(_plain(text)))
                counts[label].update(words.union(*map(_stems, words)))
            for label, found in enumerate(counts):
                yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()),
                                       pa.array([label] * len(found), pa.int32())], names=["word", "n", "label"])

    return (sample.select("text", "label").mapInArrow(counted, "word binary, n long, label int").groupBy("word")
            .agg(*[F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).cast("double").alias(name)
                   for label, name in enumerate(("other", "toxic"))]))


def _log_odds(counts: DataFrame) -> tuple[dict[bytes, float], np.ndarray]:
    """Log-odds of the words that differ between the classes beyond doubt, each drawn towards 0 by its error.

    The second result is the share of each of these words among the words of documents that are not toxic.
    """
    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not other:
        return {}, np.zeros(0)
    share = toxic / (toxic + other)
    a, b = F.col("toxic") + PRIOR * share, F.col("other") + PRIOR * (1 - share)
    odds = F.log(a / share) - F.log(b / (1 - share))
    error = SURE * F.sqrt(1 / a + 1 / b)
    sure = counts.select("word", (F.signum(odds) * (F.abs(odds) - error)).alias("score"), "other").where(
        F.abs(odds) > error).collect()
    return ({bytes(row["word"]): row["score"] for row in sure},
            np.array([(row["other"] + 0.5) / (other + 1) for row in sure]))


def _rate(scores: np.ndarray, shares: np.ndarray, other: float) -> float:
    """The decay of high sums under chance: the r > 0 at which exp(r * score) has mean 1 over ordinary words."""
    low, high = 0.0, 20.0
    rest = max(0.0, 1 - shares.sum())
    for _ in range(60):
        middle = (low + high) / 2
        if shares @ np.exp(middle * scores) + rest * np.exp(middle * other) < 1:
            low = middle
        else:
            high = middle
    return low


def _sums(model: ToxicityModel, sample: DataFrame) -> list:
    """Number of words, sums of the maximal runs, and label of each document of a bounded sample."""

    def measured(batches):
        words = WordScores(model)
        for batch in batches:
            scores = [words.of(text)[1] for text in batch.column("text").to_pylist()]
            sums = [[s for _, _, s in maximal_segments(own)] for own in scores]
            yield pa.record_batch([pa.array([len(own) for own in scores], pa.int64()),
                                   pa.array(sums, pa.list_(pa.float64())), batch.column("label")],
                                  names=["words", "sums", "label"])

    return sample.select("text", "label").mapInArrow(measured, "words long, sums array<double>, label int").collect()


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents that are not held out.

    Two thirds of them give the log-odds and the rest the calibration.  Where
    one class is missing, every document gets the same score, the share of
    toxic ones.
    """
    sample = training_sample(docs, labels, label, max_rows)
    for_words = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3)) > 0
    words, shares = _log_odds(_word_counts(sample.where(for_words)))
    model = ToxicityModel(words, OTHER_WORD)
    if words:
        model.words = {word: score + OTHER_WORD for word, score in words.items()}
        model.rate = _rate(np.array(list(model.words.values())), shares, OTHER_WORD)
    rows = _sums(model, sample.where(~for_words))
    clean = [row["words"] * np.exp(-model.rate * max(row["sums"], default=0.0)) for row in rows if not row["label"]]
    model.scale = len(clean) / sum(clean) if sum(clean) else 1.0
    evidence = [_evidence(model, row["words"], row["sums"]) for row in rows]
    model.intercept, model.slope = fit_logistic(np.array(evidence), np.array([row["label"] for row in rows], float))
    return model


def _chances(model: ToxicityModel, found: list[list[dict]]) -> np.ndarray:
    evidence = np.array([np.log1p(sum(passage["evidence"] for passage in own)) for own in found], float)
    return 1 / (1 + np.exp(-(model.intercept + model.slope * evidence)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and ``passages`` of each document.

    A passage has its code points ``start`` to ``end`` and its ``evidence``.
    A null or empty text has none.  Rows that repeat are scored alike.
    """

    def scored(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
        words = WordScores(model)
        for batch in batches:
            found = [toxic_passages(words, text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(_chances(model, found)), pa.array(found, kind)],
                                  names=["doc_id", "score", "passages"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scored, f"doc_id {kind}, score double, {PASSAGES}")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    def kept(batches):
        words = WordScores(model)
        for batch in batches:
            found = [toxic_passages(words, text or "") for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(_chances(model, found) < threshold))

    return docs.mapInArrow(kept, docs.schema)
