"""Language identification with a sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (one to three
characters, so any script works). Document frequencies come from every
training text; the weights are fitted on a bounded sample per language and
the scores calibrated with a temperature on texts left out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.llm import linear

FEATURES = 1 << 13
UNKNOWN = "und"
#: Texts of each language used to fit the weights; all texts count for frequencies.
SAMPLE_PER_LANGUAGE = 600
BLOCK_CHARS = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs, lower-cased."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    text = text or ""
    for at in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(text[max(0, at - 2) : at + BLOCK_CHARS].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        gram = codes
        for n in (1, 2, 3):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            if not len(gram):
                break
            hashed = (gram + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 13)
            skip = max(0, min(at, 2) - n + 1)
            counts += np.bincount(hashed[skip:], minlength=FEATURES)
    return counts


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, dtype=np.int64)
    rows = 0
    for batch in batches:
        for text in batch.column(0):
            seen += ngram_counts(text.as_py()) > 0
            rows += 1
    at = np.append(np.flatnonzero(seen), -1)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(seen, 0)[at] + (at < 0) * rows)], names=["feature", "texts"])


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per language; its last row is the intercept."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, texts: list[str | None]) -> np.ndarray:
        tfidf = np.stack([tf_idf(ngram_counts(t), self.idf) for t in texts])
        return (tfidf @ self.weights[:-1] + self.weights[-1]) / self.temperature


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Sublinear term frequency times ``idf``, scaled to length one."""
    x = np.log1p(counts) * idf
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 11) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Frequencies cover every row. The weights are fitted on about
    ``sample_per_language`` random rows per language, four fifths of them for
    the fit and the rest for the temperature. Without rows the model knows no
    language and every text is ``und``.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES + 1, 0)), 1.0)
    counted = labelled.select("text").mapInArrow(_document_frequencies, "feature long, texts long")
    frequency = np.zeros(FEATURES + 1)
    for row in counted.groupBy("feature").agg(F.sum("texts").alias("texts")).collect():
        frequency[row["feature"]] = row["texts"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    @F.arrow_udf("columns array<int>, values array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [tf_idf(ngram_counts(t.as_py()), idf) for t in texts]
        at = [np.flatnonzero(r) for r in rows]
        lists = [pa.array([a.astype(np.int32) for a in at], pa.list_(pa.int32())), pa.array([r[a].astype(np.float32) for r, a in zip(rows, at, strict=True)], pa.list_(pa.float32()))]
        return pa.StructArray.from_arrays(lists, names=["columns", "values"])

    shares = {lang: min(1.0, sample_per_language / n) for lang, n in sizes.items()}
    sample = labelled.sampleBy("lang", shares, seed).select("lang", features("text").alias("x")).collect()
    labels = np.array([languages.index(r["lang"]) for r in sample], dtype=np.int64)
    rows = linear.stack([(r["x"]["columns"], r["x"]["values"]) for r in sample])
    left_out = np.random.default_rng(seed).random(len(sample)) < 0.2
    weights = linear.train(rows.take(np.flatnonzero(~left_out)), labels[~left_out], len(languages), FEATURES)
    rest = rows.take(np.flatnonzero(left_out))
    return LanguageModel(languages, idf, weights, linear.temperature(rest.dot(weights) + weights[-1], labels[left_out]))


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the calibrated probability.

    A text that is null or has no letter, and every text when the model knows
    no language, is ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        readable = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_pylist()
        langs, scores = [], []
        for text, letters in zip(texts, readable, strict=True):
            if letters and model.languages:
                chances = linear.softmax(model.logits([text.as_py()]))[0]
                langs.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            else:
                langs.append(UNKNOWN)
                scores.append(0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predicted(text)
