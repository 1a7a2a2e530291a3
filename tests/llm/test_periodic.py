from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wikiload.llm import periodic


def plain_runs(words):
    """Runs found period by period; a run with a shorter period is not counted again."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            begin = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length, run = i + q - begin, words[begin : i + q]
            shorter = any(run[r:] == run[:-r] for r in range(1, q))
            if i > begin and length >= max(6, 4 * q) and not shorter:
                found.append((begin, length, q))
            i += i == begin
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for begin, length, q in runs for i in range(begin + q, begin + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(count):
    rng = np.random.default_rng(7)
    for k in range(count):
        words = ["abcD"[i] for i in rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))]
        if k % 3 == 0 and len(words) > 8:
            begin, period = rng.integers(0, len(words) // 2), rng.integers(1, len(words) // 4 + 1)
            words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
        yield " ".join(words)


def check(rows, expected):
    for text, row in zip(expected, rows, strict=True):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs, text
        assert (row["words"], row["collapsed"]) == (len(words), collapsed(words, runs))


def test_runs_equal_a_plain_search(spark):
    rows = [*texts(400), None, "", " \t", "a a a a a", "a  a\na a a a", "x y x y x y x y z", "Ab ab Ab ab Ab ab Ab ab"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    found = docs.select("doc_id", periodic.repetition(F.col("text")).alias("r")).orderBy("doc_id").collect()
    check([r["r"] for r in found], rows)


def test_long_texts_take_one_pass():
    rng = np.random.default_rng(3)
    passage = " ".join(f"w{i}" for i in rng.integers(0, 900, 4000))
    long = pa.array(["a " * 200_000, f"begin {passage} " + f"{passage} " * 5 + "end", "b c " * 90_000 + "d"])
    found = periodic._repetition(long).to_pylist()
    assert [[tuple(r.values()) for r in row["runs"]] for row in found] == [[(0, 200_000, 1)], [(1, 24_000, 4000)], [(0, 180_000, 2)]]
    assert found[1]["collapsed"] == f"begin {passage} end"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(periodic.repetition(F.col("text"))).collect() == []
