"""Toxicity scores from a chain of linear classifiers.

Each category is predicted in turn by a logistic regression over the words
of a text and their beginnings, which inflected forms share; the probabilities of earlier categories are further
inputs of later models. During training those inputs are predicted by models
that have not seen the row (out of fold), as they are for a new text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.llm import linear
from wikiload.llm.words import mix, slices, word_hashes

#: Labelled texts used of each combination of labels.
SAMPLE_PER_COMBINATION = 3000
#: A word is an input if so many texts of the sample hold it.
LEAST_TEXTS = 5
FOLDS = 4
BEGINNING_BYTES = 5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, and where each text's begin."""
    words, first = word_hashes(texts)
    beginnings, _ = word_hashes(texts, beginning=BEGINNING_BYTES)
    return np.column_stack([words, mix(beginnings)]).ravel(), 2 * first


def _distinct(texts: pa.Array) -> list[np.ndarray]:
    hashes, first = features(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


@dataclass(frozen=True)
class ToxicityChain:
    """Per category: weights of the words and beginnings, of earlier probabilities, and the intercept."""

    categories: list[str]
    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text and a column per category; 0 for texts without words, null ones too."""
        scores = np.zeros((len(texts), len(self.categories)))
        hashes, first = features(texts)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = np.flatnonzero(self.words[at] == hashes)
            owner = np.searchsorted(first, known, side="right") - 1
            pairs = np.unique(owner * len(self.words) + at[known])
            np.add.at(scores, pairs // len(self.words), self.weights[pairs % len(self.words)])
        chances = np.zeros_like(scores)
        for i in range(len(self.categories)):
            chances[:, i] = _chance(scores[:, i] + chances[:, :i] @ self.earlier[i, :i] + self.intercepts[i])
        chances[np.diff(first) == 0] = 0
        return chances


def _chance(odds: np.ndarray) -> np.ndarray:
    return np.where(np.isneginf(odds), 0.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _with_columns(rows: linear.Sparse, extra: np.ndarray, features: int) -> linear.Sparse:
    """``rows`` with dense columns added from column number ``features`` on."""
    width = extra.shape[1]
    ends = np.repeat(rows.starts[1:], width)
    columns = np.insert(rows.columns, ends, np.tile(np.arange(features, features + width), len(extra)))
    return linear.Sparse(rows.starts + width * np.arange(len(rows.starts)), columns, np.insert(rows.values, ends, extra.ravel()))


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], sample_per_combination: int = SAMPLE_PER_COMBINATION, seed: int = 5) -> ToxicityChain:
    """Learn ``categories`` (0/1 columns of ``labels``) in the given order.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the
    categories; labels with a null in any of them are left out. The fit takes
    about ``sample_per_combination`` random rows of each combination of labels
    and then corrects the intercepts to the shares among all labels. Without
    labels nothing is known of any category, and every probability is 0.
    """
    labels = labels.select("doc_id", *categories).dropna()
    combination = F.concat_ws("", *(F.col(c).cast("int") for c in categories))
    labels = labels.select("doc_id", combination.alias("combination"))
    sizes = {r["combination"]: r["count"] for r in labels.groupBy("combination").count().collect()}
    shares = {c: min(1.0, sample_per_combination / n) for c, n in sizes.items()}
    empty = np.empty(0, np.uint64)
    nothing = ToxicityChain(categories, empty, np.zeros((0, len(categories))), np.zeros((len(categories),) * 2), np.full(len(categories), -np.inf))
    if not sizes:
        return nothing

    @F.arrow_udf("array<bigint>")
    def words(texts: pa.Array) -> pa.Array:
        rows = [w.view(np.int64) for part in slices(texts) for w in _distinct(part)]
        return pa.array(rows, pa.list_(pa.int64()))

    chosen = labels.sampleBy("combination", shares, seed)  # bounded, so small enough to send to every executor
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("combination", words("text").alias("words")).toArrow()
    if not len(sample):
        return nothing
    truth = np.array([[int(c) for c in combination] for combination in sample["combination"].to_pylist()])
    lists = sample["words"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    vocabulary, texts = np.unique(hashes, return_counts=True)
    vocabulary = vocabulary[texts >= LEAST_TEXTS]
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
    known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
    starts = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
    rows = linear.Sparse(starts, at[known], np.ones(known.sum()))

    fold = np.random.default_rng(seed).integers(0, FOLDS, len(sample))
    width, count = len(vocabulary), len(categories)
    before = np.zeros((len(sample), 0))
    weights, earlier, intercepts = np.zeros((width, count)), np.zeros((count, count)), np.zeros(count)
    options = {"l1": 2.0, "l2": 0.5, "rate": 0.1, "epochs": 4}
    for i in range(count):
        inputs, target = _with_columns(rows, before, width), truth[:, i]
        model = linear.train(inputs, target, 2, width + i, **options)
        odds = model[:, 1] - model[:, 0]
        weights[:, i], earlier[i, :i] = odds[:width], odds[width:-1]
        positive = sum(n for c, n in sizes.items() if c[i] == "1")
        shift = np.log((positive + 0.5) / (sum(sizes.values()) - positive + 0.5)) - np.log((target.sum() + 0.5) / ((1 - target).sum() + 0.5))
        intercepts[i] = odds[-1] + shift
        out_of_fold = np.zeros(len(sample))
        if i + 1 < count:
            for f in range(FOLDS):
                held = np.flatnonzero(fold == f)
                part = linear.train(inputs.take(np.flatnonzero(fold != f)), target[fold != f], 2, width + i, **options)
                logits = inputs.take(held).dot(part) + part[-1]
                out_of_fold[held] = _chance(logits[:, 1] - logits[:, 0] + shift)
        before = np.column_stack([before, out_of_fold])
    used = np.flatnonzero(np.abs(weights).sum(axis=1))
    return ToxicityChain(categories, vocabulary[used], weights[used], earlier, intercepts)


def score(chain: ToxicityChain, text: Column) -> Column:
    """Array of the probabilities of the chain's categories, in their order."""

    @F.arrow_udf("array<double>")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [chain.probabilities(part) for part in slices(texts)]
        return pa.array(list(np.concatenate(parts)) if parts else [], pa.list_(pa.float64()))

    return scored.asNondeterministic()(text)  # so that a filter on it doesn't run it twice
