"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its own look and that of the lines beside it speak for a
label, and neighbouring lines tend to share one.  Forward-backward gives every line the
probability of being good; weighted by length and calibrated, these give the document's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
TRAINED_DOCUMENTS = 3_000
STEPS = 200
#: Score from which a document counts as good.
GOOD = 0.7

_LINE = re.compile(r"[^\x20\x09-\x0D]")
_FEATURES = 13


def _line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per line with a word, and the lines' lengths."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        if not _LINE.search(line):
            continue
        words, n = line.split() or [line], len(line)
        letters = sum(map(str.isalpha, line))
        capitals = sum(map(str.isupper, line))
        digits = sum(map(str.isdigit, line))
        marks = n - letters - digits - line.count(" ")
        odd = sum(line.count(c) for c in "#*$%&|<>@{}[]\\^~_=")
        rows.append((
            1.0, min(np.log1p(n) / 5, 2), capitals / max(letters, 1), float(capitals > 0.5 * letters), digits / n, np.sqrt(marks / n),
            np.sqrt(odd / n), float(odd > 0.02 * n), len(set(words)) / len(words), min(letters / len(words) / 10, 2), float(line in seen),
            float(line.rstrip()[-1:] in ".!?:\"'"), sum(map(str.__eq__, words, words[1:])) / len(words),
        ))
        seen.add(line)
        sizes.append(n)
    return np.array(rows, np.float64).reshape(-1, _FEATURES), np.array(sizes, np.float64)


class Chains:
    """The lines of several documents, longest document first, so that chains run side by side."""

    def __init__(self, texts: list[str | None]) -> None:
        found = [_line_features(text or "") for text in texts]
        self.counts = np.array([len(sizes) for _, sizes in found], np.int64)
        self.bounds = np.concatenate(([0], np.cumsum(self.counts)))
        self.sizes = np.concatenate([sizes for _, sizes in found]) if found else np.empty(0)
        self.order = np.argsort(-self.counts, kind="stable")
        self.features = np.concatenate([self._with_neighbours(f) for f, _ in found]) if found else np.empty((0, 3 * _FEATURES))
        deepest = int(self.counts.max(initial=0))
        #: Per step, the rows of all documents that reach it.
        reach = np.searchsorted(-self.counts[self.order], -np.arange(deepest), side="left")
        self.steps = [self.bounds[:-1][self.order[:n]] + t for t, n in enumerate(reach)]

    @staticmethod
    def _with_neighbours(own: np.ndarray) -> np.ndarray:
        empty = np.zeros((1, _FEATURES))
        return np.hstack((own, np.vstack((empty, own))[: len(own)], np.vstack((own[1:], empty))[: len(own)]))

    def marginals(self, weights: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of bad-bad and good-good steps."""
        scores = np.zeros((len(self.features), 2))
        scores[:, 1] = self.features @ weights
        forward, backward = scores.copy(), np.zeros_like(scores)
        links = np.diag(stay)
        for before, rows in zip(self.steps, self.steps[1:]):
            forward[rows] += np.logaddexp.reduce(forward[before[: len(rows)], :, None] + links, axis=1)
        for before, rows in reversed(list(zip(self.steps, self.steps[1:]))):
            after = (scores[rows] + backward[rows])[:, None, :] + links
            backward[before[: len(rows)]] = np.logaddexp.reduce(after, axis=2)
        both = forward + backward
        total = np.logaddexp(both[:, 0], both[:, 1])
        pairs = np.zeros(2)
        for before, rows in zip(self.steps, self.steps[1:]):
            rows_before = before[: len(rows)]
            joint = forward[rows_before] + stay + scores[rows] + backward[rows] - total[rows][:, None]
            pairs += np.exp(joint).sum(0)
        return np.exp(both[:, 1] - total), pairs

    def averages(self, good: np.ndarray) -> np.ndarray:
        """Length-weighted mean of each document; without lines, not a number."""
        sums = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[self.bounds])
        with np.errstate(invalid="ignore", divide="ignore"):
            return sums(good * self.sizes) / sums(self.sizes)


def fit(texts: list[str | None], labels: np.ndarray) -> Callable[[list[str | None]], np.ndarray]:
    """A function that scores texts, learned from texts labelled 1 (good) or 0.

    Every line first takes its document's label.  As bad documents can hold good lines,
    lines that the first model finds clearly good are then relabelled and the model refitted.
    """
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():  # nothing to tell apart
        share = float((labels.sum() + 1) / (len(labels) + 2))
        return lambda rows: np.full(len(rows), share)
    chains = Chains(texts)
    truth = np.repeat(labels, chains.counts)
    weights, stay = np.zeros(chains.features.shape[1]), np.zeros(2)
    for _ in range(2):
        weights, stay = _ascend(chains, truth, weights, stay)
        good, _pairs = chains.marginals(weights, stay)
        truth = np.where(np.repeat(labels, chains.counts) == 1, 1.0, (good > 0.9).astype(float))
    average = chains.averages(good)
    some = ~np.isnan(average)
    slope, shift = _calibrated(average[some], labels[some])
    prior = float(labels.mean())

    def score(rows: list[str | None]) -> np.ndarray:
        lines = Chains(rows)
        mean = lines.averages(lines.marginals(weights, stay)[0])
        return np.where(np.isnan(mean), prior, 1 / (1 + np.exp(-(slope * np.nan_to_num(mean) + shift))))

    return score


def _ascend(chains: Chains, truth: np.ndarray, weights: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the regularised likelihood of line labels by adaptive gradient steps."""
    seen_pairs = np.zeros(2)
    for before, rows in zip(chains.steps, chains.steps[1:]):
        a, b = truth[before[: len(rows)]], truth[rows]
        seen_pairs += ((1 - a) * (1 - b)).sum(), (a * b).sum()
    values = np.concatenate((weights, stay))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, pairs = chains.marginals(values[:-2], values[-2:])
        slope = np.concatenate((chains.features.T @ (truth - good), seen_pairs - pairs)) / max(len(truth), 1) - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:-2], values[-2:]


def _calibrated(average: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from mean line quality to the document's label."""
    inputs, found = np.column_stack((average, np.ones(len(average)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ found))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curve, inputs.T @ (labels - p) - 1e-2 * found), -5, 5)
    return float(found[0]), float(found[1])


def held_out() -> Column:
    """Whether a document is kept from training: a fixed quarter by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document.

    The model sees the texts of at most ``TRAINED_DOCUMENTS`` labelled documents that are
    not held out.  Missing and empty texts get the share of good documents.  Labels without
    a quality are skipped, and with no labels every score is 0.5.
    """
    known = labels.where("quality is not null").where(~held_out()).select(F.col("doc_id").alias("_id"), "quality").dropDuplicates(["_id"])
    sample = (
        known.orderBy(F.xxhash64("_id"), "_id").limit(TRAINED_DOCUMENTS)
        .join(docs.select("doc_id", "text"), F.col("_id") == F.col("doc_id")).orderBy("_id", "text").select("text", "quality").toPandas()
    )
    score = fit(sample["text"].tolist(), sample["quality"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score(part.column(2).to_pylist()), pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
