from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from wikiload.llm import token_counts
from wikiload.llm.token_counts import MARK, UnigramCounter

TEXTS = [None, "", " \t\n", "aab abab  ba", "xyz aééb", "abc" * 50, "日本 a", "b a b", "a\x1cb \x1f c\x85d", "aaaa " * 20_000]


def library(pieces, byte_fallback=False):
    vocabulary = [("<unk>", 0.0), *pieces.items()]
    if byte_fallback:
        vocabulary += [(f"<0x{b:02X}>", -50.0) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("seed", range(8))
def test_counts_equal_the_tokenizer_with_ties(seed):
    rng = np.random.default_rng(seed)
    names = {"".join(rng.choice([MARK, "a", "b", "c"], rng.integers(1, 5))) for _ in range(25)}
    pieces = {n: float(-rng.integers(1, 4)) for n in names if MARK not in n[1:]}
    counter, expected = UnigramCounter(pieces), library(pieces)
    texts = ["".join(rng.choice(list("abcab d"), 40)) for _ in range(200)]
    assert [counter.count(t)[0] for t in texts] == [expected(t) for t in texts]


def test_public_vocabulary(spark):
    pieces, has_bytes = token_counts.ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert has_bytes and len(pieces) > 30_000
    texts = [*TEXTS, "The quick brown fox, isn't it?", "Straße und Übung 123"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, tokens string")
    for fallback in (False, True):
        expected = library(pieces, fallback)
        counted = docs.select("text", token_counts.count_tokens(UnigramCounter(pieces, fallback), F.col("text")).alias("c")).collect()
        assert [r["c"]["tokens"] for r in counted] == [expected(r["text"]) for r in counted]


def test_empty_vocabulary():
    assert UnigramCounter({}).count("ab c")[0] == 2
