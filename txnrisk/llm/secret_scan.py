"""Find credentials in text: by rules, and by a small character network that learns from what the rules find.

Rules catch well-known forms.  Anything else that looks like a key (a longer
run of key characters with a digit in it) is a candidate, and a convolutional
network judges its characters and those around it.  It looks at a long candidate
through overlapping windows, of which the most suspicious one counts, since a key
may stand at the end of an address.  The network learns from a bounded number of
candidates of all documents, where one that the rules confirm counts as a
finding.  It also sees each one without its surroundings, so that it learns the
look of a key and not just the word before it.  All candidates that it has not
learned from calibrate its probability and give the one to report from: it finds
the wanted share of known findings with as few others as can be, and lies halfway
to the next other candidate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.labels import fit_logistic
from txnrisk.llm.text import text_of
from txnrisk.operators.positions import with_position
from txnrisk.session import materialize

RULES = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
                         re.ASCII),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{24,})"),
}
SHORTEST = 6
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
BEFORE, INSIDE, AFTER = 32, 48, 16
_STRETCH = 8 * INSIDE  # characters of a candidate that are one example to learn from
_PARTS = (slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE), slice(BEFORE + INSIDE, BEFORE + INSIDE + AFTER))
_WIDTH, _DEPTH, _FILTERS = 5, 8, 16

Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by start, then in the order of the rules."""
    found = [(kind, *match.span()) for kind, rule in RULES.items() for match in rule.finditer(text)
             if len(match["value"]) >= SHORTEST]
    return sorted(found, key=lambda span: span[1])


def candidates(text: str) -> list[tuple[int, int]]:
    """Where runs of key characters stand that hold a digit and a letter."""
    return [match.span() for match in CANDIDATE.finditer(text)
            if re.search("[0-9]", match[0]) and re.search("[A-Za-z]", match[0])]


def _overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < other_end and other_start < end for _, other_start, other_end in spans)


def window(text: str, start: int, end: int) -> str:
    """A candidate between what stands before and after it, each padded to its fixed place."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))


def windows(text: str, start: int, end: int) -> list[str]:
    """Windows that cover a candidate; neighbours share half of their inner part or more."""
    last = max(start, end - INSIDE)
    return [window(text, at, min(end, at + INSIDE)) for at in (*range(start, last, INSIDE // 2), last)]


def encode(windows: list[str]) -> np.ndarray:
    """Character numbers: ASCII as it is, everything else 127."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "replace"), np.uint32)
    return np.minimum(codes, 127).astype(np.int64).reshape(len(windows), -1)


@dataclass
class CharacterNetwork:
    """Character vectors, one convolution, the maximum of each filter before, in and after the candidate, and a sum."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> CharacterNetwork:
        return cls(rng.normal(0, 0.5, (128, _DEPTH)), rng.normal(0, 0.2, (_WIDTH * _DEPTH, _FILTERS)),
                   np.zeros(_FILTERS), rng.normal(0, 0.2, len(_PARTS) * _FILTERS), np.zeros(1))

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.weights, self.offset]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The log-odds of each row, and what the gradient needs."""
        padded = np.pad(codes, ((0, 0), (_WIDTH // 2, _WIDTH // 2)))
        near = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH, axis=1)
        inputs = self.vectors[near].reshape(*codes.shape, -1)
        active = inputs @ self.filters + self.bias
        places = np.stack([active[:, part].argmax(axis=1) + part.start for part in _PARTS], axis=1)
        pooled = np.maximum(np.take_along_axis(active, places.reshape(len(codes), -1, _FILTERS), axis=1), 0)
        flat = pooled.reshape(len(codes), -1)
        return flat @ self.weights + self.offset, (near, inputs, places, flat)

    def gradients(self, error: np.ndarray, state: tuple) -> list[np.ndarray]:
        """Gradients of the loss, given that of each row's log-odds."""
        near, inputs, places, flat = state
        back = ((flat > 0) * error[:, None] * self.weights).reshape(places.shape)
        rows, filters = np.arange(len(error))[:, None, None], np.arange(_FILTERS)
        seen = inputs[rows, places]  # row, part, filter, input
        by_filter = np.einsum("npf,npfi->if", back, seen)
        by_vector = np.zeros_like(self.vectors)
        into = (back[..., None] * self.filters.T[filters]).reshape(-1, _DEPTH)
        np.add.at(by_vector, near[rows, places].reshape(-1), into)
        return [by_vector, by_filter, back.sum(axis=(0, 1)), flat.T @ error, error.sum(keepdims=True)]


def highest(odds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the highest log-odds of each candidate stand, given how many windows in a row belong to each."""
    ends = np.cumsum(sizes)
    return np.array([end - size + odds[end - size:end].argmax() for size, end in zip(sizes, ends)], np.int64)


def train(examples: list[np.ndarray], labels: np.ndarray, steps: int = 1200, batch: int = 128, rate: float = 0.01,
          seed: int = 3) -> CharacterNetwork:
    """Fit the network with Adam to the most suspicious window of each example.

    Each batch holds findings and others in equal number, half of them without context.
    """
    rng = np.random.default_rng(seed)
    network = CharacterNetwork.new(rng)
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    groups = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(group, batch // 2) for group in groups])
        sizes = np.array([len(examples[row]) for row in rows])
        seen = np.concatenate([examples[row] for row in rows])
        alone = np.repeat(rng.random(batch) < 0.5, sizes)
        seen[np.ix_(alone, np.r_[_PARTS[0], _PARTS[2]])] = 0
        odds, state = network.forward(seen)
        if len(seen) > batch:
            top = highest(odds, sizes)
            odds, state = odds[top], tuple(part[top] for part in state)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / batch
        for p, g, m, s in zip(network.parameters(), network.gradients(error, state), means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network


def _odds(network: CharacterNetwork, candidates: list[list[str]]) -> np.ndarray:
    """The highest log-odds among the windows of each candidate."""
    flat = [own for windows in candidates for own in windows]
    odds = np.concatenate([network.forward(encode(flat[at:at + 512]))[0] for at in range(0, len(flat), 512)])
    return odds[highest(odds, np.array([len(windows) for windows in candidates]))]


@dataclass
class SecretModel:
    """A network, the line that turns its log-odds into a probability, and the probability to report from."""

    network: CharacterNetwork
    intercept: float
    slope: float
    threshold: float

    def probability(self, candidates: list[list[str]]) -> np.ndarray:
        """The probability of each candidate, given its windows."""
        if not candidates:
            return np.zeros(0)
        odds = _odds(self.network, candidates)
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * odds, -30, 30)))


def _examples(text: str) -> list[tuple[list[str], int]]:
    """The windows of each candidate, or of each stretch of a very long one, and whether the rules find something there."""
    spans = rule_spans(text)
    stretches = [(at, min(end, at + _STRETCH)) for start, end in candidates(text) for at in range(start, end, _STRETCH)]
    return [(windows(text, *stretch), int(_overlaps(*stretch, spans))) for stretch in stretches]


def _threshold(findings: np.ndarray, others: np.ndarray, recall: float) -> float:
    """The probability that at least the share ``recall`` of the findings reaches, midway to the next other candidate."""
    high = float(np.sort(findings)[int((1 - recall) * len(findings))])
    return (float(others[others < high].max(initial=0.0)) + high) / 2


def fit(docs: DataFrame, max_candidates: int = 20_000, recall: float = 0.95) -> SecretModel | None:
    """Learn from the candidates of all documents: about ``max_candidates`` at most, half of them findings.

    Both kinds are drawn by hash, each from all of its kind, so that rare
    findings are not missed.  A fifth of them is set aside.  With all that were
    not drawn, these calibrate the probability and set the threshold, at which
    the network alone recognises the share ``recall`` of their findings.  None if all documents together have fewer
    than ten findings or ten other candidates: then the rules work alone.
    """

    def labelled(batches):
        for batch in batches:
            rows = [row for text in batch.column("text").to_pylist() for row in _examples(text)]
            seen, labels = zip(*rows) if rows else ((), ())
            yield pa.record_batch([pa.array(seen, pa.list_(pa.string())), pa.array(labels, pa.int32())],
                                  names=["windows", "label"])

    found = docs.select(text_of().alias("text")).mapInArrow(labelled, "windows array<string>, label int")
    found = materialize(found.distinct())
    total = {row["label"]: row["count"] for row in found.groupBy("label").count().collect()}
    if min(total.get(label, 0) for label in (0, 1)) < 10:
        return None
    share = [min(1.0, max_candidates / 2 / total[label]) for label in (0, 1)]
    place = F.pmod(F.xxhash64("windows"), F.lit(1 << 40)) / float(1 << 40)
    placed = found.select("windows", "label", place.alias("place"))
    chosen = F.col("place") < F.when(F.col("label") == 1, share[1]).otherwise(share[0])
    drawn = sorted(placed.where(chosen).collect(), key=lambda row: (row["place"], row["windows"]))
    labels = np.array([row["label"] for row in drawn])
    aside = np.zeros(len(labels), bool)
    for label in (0, 1):
        aside[np.flatnonzero(labels == label)[::5]] = True
    network = train([encode(row["windows"]) for row, out in zip(drawn, aside) if not out], labels[~aside])

    def judged(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(_odds(network, batch.column("windows").to_pylist())), batch.column("label")],
                                      names=["odds", "label"])

    odds = _odds(network, [row["windows"] for row, out in zip(drawn, aside) if out])
    first = docs.sparkSession.createDataFrame(list(zip(odds.tolist(), labels[aside].tolist())), "odds double, label int")
    others = placed.where(~chosen).select("windows", "label").mapInArrow(judged, "odds double, label int")
    unseen = materialize(first.unionByName(others))
    # a candidate counts for those of its label that the network has learned from, too
    return SecretModel(network, *_calibrated(unseen, [1 / (5 - 4 * part) for part in share], recall))


def _calibrated(unseen: DataFrame, times: list[float], recall: float) -> tuple[float, float, float]:
    """Intercept, slope and threshold from the log-odds and labels of all rows, which count ``times`` by label.

    The line is fitted to the mean and number of the rows in each hundredth of log-odds.
    """
    bins = (unseen.groupBy("label", F.round(F.greatest(F.least("odds", F.lit(100.0)), F.lit(-100.0)), 2).alias("bin"))
            .agg(F.avg("odds").alias("odds"), F.count(F.lit(1)).alias("n")).orderBy("label", "bin").collect())
    odds, known, n = (np.array([row[c] for row in bins], float) for c in ("odds", "label", "n"))
    intercept, slope = fit_logistic(odds, known, n * np.array(times)[known.astype(int)])
    line = F.greatest(F.least(F.lit(intercept) + F.lit(slope) * F.col("odds"), F.lit(30.0)), F.lit(-30.0))
    chances = unseen.select("label", (1 / (1 + F.exp(-line))).alias("chance"))
    placed = with_position(chances.where("label = 1"), ["chance"])
    high = placed.where(F.col("pos") == F.floor(F.lit(1 - recall) * F.col("n"))).first()["chance"]
    below = chances.where((F.col("label") == 0) & (F.col("chance") < high)).agg(F.max("chance")).first()[0]
    return intercept, slope, _threshold(np.array([high]), np.array([below or 0.0]), recall)


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``doc_id`` and ``spans`` of each document: an array of ``kind``, ``start``, ``end`` (exclusive) and ``score``.

    Positions count code points; spans come by start.  A span that a rule
    finds is always there, with score 1; those of kind ``learned`` overlap none
    of them.  A null text counts as empty, and repeated rows are scanned alike.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scanned(batches):
        for batch in batches:
            found, asked = [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                spans = rule_spans(text or "")
                found.append([{"kind": k, "start": a, "end": b, "score": 1.0} for k, a, b in spans])
                asked += [(at, a, b, windows(text, a, b)) for a, b in candidates(text or "") if not _overlaps(a, b, spans)]
            chances = model.probability([row[3] for row in asked]) if model else []
            for (at, start, end, _), chance in zip(asked, chances):
                if chance >= model.threshold:
                    found[at].append({"kind": LEARNED, "start": start, "end": end, "score": float(chance)})
            found = [sorted(spans, key=lambda span: span["start"]) for spans in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    docs = docs.select("doc_id", "text")
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scanned, f"doc_id {id_kind}, spans array<struct<kind:string,start:int,end:int,score:double>>")
