"""Score how likely a document is good text, by an additive model that can be read.

Each feature has a lookup table from value bins to log-odds; a few pairs of
features have one each for what they only show together.  Training goes round
the features again and again and adds a shallow tree over the bins of one at a
time, so that no feature takes credit for another.  Scoring adds up table
entries for a whole batch of documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.labels import training_sample

FEATURES = ("words", "word_length", "capitals", "digits", "exclamations", "marks", "sentence_ends", "symbols",
            "distinct_words", "repeated_runs", "repeated_lines", "line_words", "marked_words")
_MARKS = np.zeros((5, 256))
for _row, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", ",;:'\"()-", ".")):
    _MARKS[_row, list(_chars.encode())] = 1
_SYMBOLS = np.zeros(256)
_SYMBOLS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 1


def features(text: str) -> list[float]:
    """The values of ``FEATURES`` for a text; all 0 for one without words."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = sum(map(len, words))
    runs = list(zip(words, words[1:], words[2:])) or [()]
    lines = [line for line in raw.split(b"\n") if line]
    marked = sum(word[-1] in b"#$%&*|!<>" for word in words)
    return [np.log(n), size / n, *(_MARKS @ counts / size), _SYMBOLS @ counts / size, len(set(words)) / np.sqrt(n),
            1 - len(set(runs)) / len(runs), 1 - len(set(lines)) / len(lines), np.log(n / len(lines)), marked / n]


@dataclass
class AdditiveModel:
    """``edges`` split each feature into bins; ``pairs`` maps two features to a table over their coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """The sum of the table entries of each row."""
        total = np.full(len(values), self.intercept)
        for column, edges, table in zip(values.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        if self.pairs:
            bins = [np.searchsorted(edges, column, side="right") for column, edges in zip(values.T, self.coarse)]
            for (a, b), table in self.pairs.items():
                total += table[bins[a], bins[b]]
        return total


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a regression tree of the given depth over ordered bins."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g ** 2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > gradient.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            value = np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1),
                                    _leaves(gradient[cut:], weight[cut:], depth - 1)])
    return value


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: the best cut of one, then of the other on each side."""
    best, chosen = -1.0, np.zeros_like(gradient)
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            value = np.concatenate([np.broadcast_to(_leaves(g[part].sum(0), w[part].sum(0), 1), g[part].shape)
                                    for part in (slice(0, cut), slice(cut, None))])
            if (gain := float((value * g).sum())) > best:
                best, chosen = gain, value.T if turned else value
    return chosen


def _loss(odds: np.ndarray, label: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(label == 1, -odds, odds)))) if len(odds) else 0.0


def _boost(bins: list[np.ndarray], shapes: list, leaves, start: np.ndarray, label: np.ndarray, check: np.ndarray,
           rounds: int, rate: float, patience: int = 20) -> list[np.ndarray]:
    """Go round the tables, each time adding a small tree over one; keep the round that serves the ``check`` rows best."""
    tables, odds = [np.zeros(shape) for shape in shapes], start.copy()
    kept, least, since = [table.copy() for table in tables], _loss(odds[check], label[check]), 0
    for _ in range(rounds):
        for table, bin_of in zip(tables, bins):
            chance = 1 / (1 + np.exp(-odds))
            gradient = np.bincount(bin_of[~check], (label - chance)[~check], table.size).reshape(table.shape)
            weight = np.bincount(bin_of[~check], (chance * (1 - chance))[~check], table.size).reshape(table.shape)
            step = rate * leaves(gradient, weight)
            table += step
            odds += step.reshape(-1)[bin_of]
        since += 1
        if (loss := _loss(odds[check], label[check])) < least - 1e-6:
            kept, least, since = [table.copy() for table in tables], loss, 0
        if since >= patience:
            break
    return kept


def fit_tables(values: np.ndarray, label: np.ndarray, bins: int = 48, coarse_bins: int = 8, rounds: int = 400,
               max_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit to rows of features and labels 0 or 1; every fifth row decides when to stop."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    intercept = float(np.log(share / (1 - share)))
    if not 0 < label.sum() < len(label):
        return AdditiveModel(intercept, [np.zeros(0)] * values.shape[1], [np.zeros(1)] * values.shape[1])
    check = np.arange(len(label)) % 5 == 0
    edges = [_edges(column, bins) for column in values.T]
    own = [np.searchsorted(e, column, side="right") for e, column in zip(edges, values.T)]
    start = np.full(len(label), intercept)
    tables = _boost(own, [len(e) + 1 for e in edges], lambda g, w: _leaves(g, w, 2), start, label, check, rounds, rate)
    model = AdditiveModel(intercept, edges, tables)

    coarse = [_edges(column, coarse_bins) for column in values.T]
    rough = [np.searchsorted(e, column, side="right") for e, column in zip(coarse, values.T)]
    odds = model.log_odds(values)
    chance = 1 / (1 + np.exp(-odds))
    gains, cells, shapes = {}, {}, {}
    for a, b in combinations(range(len(coarse)), 2):
        shapes[a, b] = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cells[a, b] = rough[a] * shapes[a, b][1] + rough[b]
        size = int(np.prod(shapes[a, b]))
        gradient = np.bincount(cells[a, b], label - chance, size).reshape(shapes[a, b])
        weight = np.bincount(cells[a, b], chance * (1 - chance), size).reshape(shapes[a, b])
        gains[a, b] = float((_pair_leaves(gradient, weight) * gradient).sum())
    pairs = sorted(gains, key=gains.get, reverse=True)[:max_pairs]
    found = _boost([cells[p] for p in pairs], [shapes[p] for p in pairs], _pair_leaves, odds, label, check,
                   rounds // 4, rate)
    model.coarse, model.pairs = coarse, dict(zip(pairs, found))
    return model


def _features_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([features(text or "") for text in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Learn from at most ``max_rows`` labelled documents that are not held out; only their features are collected."""

    def measured(batches):
        for batch in batches:
            values = pa.array(list(_features_of(batch)), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("label"), values], names=["label", "values"])

    sample = training_sample(docs, labels, label, max_rows).select("label", "text")
    rows = sorted(sample.mapInArrow(measured, "label int, values array<double>").collect())  # the same model each time
    values = np.array([row["values"] for row in rows], float).reshape(-1, len(FEATURES))
    order = np.random.default_rng(5).permutation(len(rows))
    return fit_tables(values[order], np.array([row["label"] for row in rows], float)[order])


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (probability of good text) of each document; a null text counts as empty."""

    def scored(batches):
        for batch in batches:
            chance = 1 / (1 + np.exp(-model.log_odds(_features_of(batch))))
            yield pa.record_batch([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
