"""Language model scores from a probabilistic suffix tree.

The tree predicts the next character from the longest context it has kept. A
context of up to five characters, over word borders, is kept if what follows it
differs enough from what follows the same context without its first character,
or if it was seen often, so a larger corpus gives a larger tree. Frequent contexts are held by each task,
the others stay in tables and are joined. Word counts of the whole training
corpus give a unigram baseline beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.llm.words import NON_SPACE, slices, text_bytes, word_hashes
from wikiload.session import run_dir, write_and_read

DEPTH = 5
#: A context that occurred less often is never kept.
LEAST_COUNT = 2
#: A context that occurred so often is kept even if it makes no difference itself.
OFTEN = 256
#: Contexts with this share of all characters are looked up in each task, so there are at most DEPTH / FREQUENT_SHARE.
FREQUENT_SHARE = 2e-6
#: Least gain in log likelihood (nats) over all occurrences of a context, for each symbol that follows it.
LEAST_GAIN = 3.0
#: Words with at least 1 / FREQUENT_WORDS of all tokens are looked up in each task.
FREQUENT_WORDS = 200_000
PAD = b"\n" * DEPTH
BLOCK = 1 << 20
WORD, GRAM, TEXT = 0, 1, 2
#: Whether a context was kept, and whether each task holds it.
LEFT_OUT, RARE, FREQUENT = 0, 1, 2


def stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes to predict, and where each begins.

    A text is its words (A-Z as a-z) with one space between them and a line
    end after them. Line ends before it stand for the missing context.
    """
    data, offsets = text_bytes(texts)
    parts = [PAD + b" ".join(data[a:b].tobytes().lower().split()) + b"\n" for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each predicted byte with its context in one number, the byte itself lowest."""
    gram = np.zeros(max(0, len(data) - DEPTH), dtype=np.int64)
    for i in range(DEPTH + 1):
        gram = gram << 8 | data[i : i + len(gram)]
    inside = np.ones(len(gram) + DEPTH, dtype=bool)
    inside[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return gram[inside[DEPTH:]]


class _Counter:
    """Counts of 64-bit keys, summed up whenever many have come together."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        self._append(*_sums(keys, np.ones(len(keys), np.int64)))
        if self.waiting > 4_000_000:
            self._append(*self.total())

    def _append(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate([np.empty(0, np.int64), *x]) for x in (self.keys, self.counts))
        self.keys, self.counts, self.waiting = [], [], 0
        return _sums(keys, counts)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    if (counts == 1).all():
        keys = np.sort(keys)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[starts], np.diff(np.append(starts, len(keys)))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, grams, texts = _Counter(), _Counter(), 0
    for batch in batches:
        for part in slices(batch.column(0)):
            texts += len(part)
            words.add(word_hashes(part, NON_SPACE)[0].view(np.int64))
            grams.add(_grams(*stream(part)))
    for kind, (keys, counts) in ((WORD, words.total()), (GRAM, grams.total()), (TEXT, (np.zeros(1, np.int64), np.array([texts])))):
        for at in range(0, len(keys), BLOCK):
            part = keys[at : at + BLOCK]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(counts[at : at + BLOCK])], names=["kind", "key", "n"])


@dataclass(frozen=True)
class SuffixTree:
    """Frequent contexts as nodes; node 0 is the empty context.

    ``longer[node, symbol]`` is the node of the context with one more
    character before it. Where none was kept it is the node's twin (number
    plus the count of nodes), where the path ends. Where a rare one was kept it
    is a second twin (number plus twice the count). ``chances`` has
    the log10 probability of each symbol after each node.
    """

    symbols: np.ndarray
    longer: np.ndarray
    chances: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """log10 probability of each text; null is scored as an empty text."""
        return self.walk(texts)[0]

    def walk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores without characters after rare contexts; these characters with their contexts, and how many each text has."""
        data, starts = stream(texts)
        sums, rare, each = np.zeros(len(texts)), [np.empty(0, np.int64)], np.zeros(len(texts), np.int64)
        width = self.longer.shape[1]
        longer, chances = self.longer.ravel(), self.chances.ravel()
        for at in range(DEPTH, len(data), BLOCK):
            symbols = self.symbols[data[at - DEPTH : at + BLOCK]]
            count = len(symbols) - DEPTH
            node = np.zeros(count, dtype=np.int64)
            for back in range(1, DEPTH + 1):
                further = longer[np.minimum(node, len(self.chances) - 1) * width + symbols[DEPTH - back : DEPTH - back + count]]
                node = np.where(node < len(self.chances), further, node)
            chance = chances[node % len(self.chances) * width + symbols[DEPTH:]]
            open_ = np.flatnonzero(node >= 2 * len(self.chances))
            chance[open_] = 0
            text = np.searchsorted(starts, open_ + at, side="right") - 1
            inside = open_ + at >= starts[text] + DEPTH
            place = open_[inside] + at
            gram = np.zeros(len(place), dtype=np.int64)
            for back in range(DEPTH, -1, -1):
                gram = gram << 8 | data[place - back]
            rare.append(gram)
            each += np.bincount(text[inside], minlength=len(texts))
            owner = np.searchsorted(starts, np.arange(at, at + count, 1 << 10), side="right") - 1
            first, last = int(owner[0]), int(np.searchsorted(starts, at + count)) - 1
            reached = np.concatenate([[0.0], np.cumsum(chance, dtype=np.float64)])
            low = np.clip(starts[first : last + 1] + DEPTH - at, 0, count)
            high = np.clip(starts[first + 1 : last + 2] - at, 0, count)
            sums[first : last + 1] += reached[np.maximum(low, high)] - reached[low]
        return sums, np.concatenate(rare), each


def build(levels: list[pa.Table], rare: list[np.ndarray], characters: int) -> SuffixTree:
    """Tree of the frequent contexts, the empty one first.

    ``levels[d]`` has numbers (``key``) of d characters and the next one, its
    ``chance`` and the share ``unseen`` that the context leaves to others.
    ``rare[d]`` has the rare contexts of d characters that extend a frequent one.
    """
    seen = np.unique(levels[0]["key"].to_numpy()).astype(np.int64)
    symbols = np.full(256, len(seen), dtype=np.int64)  # the last symbol stands for each byte never seen
    symbols[seen] = np.arange(len(seen))
    width = len(seen) + 1
    root = np.full(width, 1 / (characters + 256))
    root[symbols[levels[0]["key"].to_numpy()]] = levels[0]["chance"].to_numpy()
    chances, nodes, links, open_ = [root], {0: 0}, [], []
    for depth in range(1, len(levels)):
        shorter = (1 << 8 * (depth - 1)) - 1
        open_ += [(nodes[c & shorter], symbols[c >> 8 * (depth - 1)]) for c in rare[depth].tolist()]
        order = np.argsort(levels[depth]["key"].to_numpy())
        keys, chance, unseen = (levels[depth][c].to_numpy()[order] for c in ("key", "chance", "unseen"))
        contexts = keys >> 8
        edges = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1], [True]])).tolist() if len(keys) else []
        kept = {}
        for a, b in pairwise(edges):
            context = int(contexts[a])
            parent = nodes[context & shorter]
            row = chances[parent] * unseen[a]
            row[symbols[keys[a:b] & 255]] = chance[a:b]
            kept[context] = len(chances)
            links.append((parent, symbols[context >> 8 * (depth - 1)], len(chances)))
            chances.append(row)
        nodes = kept
    count = len(chances)
    longer = np.repeat(np.arange(count, 2 * count, dtype=np.int32), width).reshape(count, width)
    for parent, symbol, node in links:
        longer[parent, symbol] = node
    for parent, symbol in open_:
        longer[parent, symbol] = parent + 2 * count
    return SuffixTree(symbols, longer, np.log10(np.array(chances)).astype(np.float32))


def _last(key: Column, characters: int) -> Column:
    return key.bitwiseAND((1 << 8 * characters) - 1)


def _grow(shorter: DataFrame, grams: DataFrame, depth: int, frequent: float, least_count: int, least_gain: float) -> DataFrame:
    """Every ``key`` of ``depth`` characters and the next one, with the next one's ``chance``.

    ``state`` tells whether the context was kept, ``above`` the same of the
    context without its first character, whose chances hold if it was not.
    """
    level = grams.groupBy(_last(F.col("key"), depth + 1).alias("key")).agg(F.sum("n").alias("n"))
    before = shorter.select(F.col("key").alias("end"), F.col("chance").alias("before"), F.col("state").alias("above"))
    level = level.join(before, _last(level["key"], depth) == F.col("end"))
    each = F.collect_list(F.struct("key", "n", "before")).alias("each")
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("before"))).alias("gain")
    level = level.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.max("above").alias("above"), gain, each)
    differs = F.col("gain") - F.col("total") * F.log("total") >= least_gain * F.col("kinds")
    # Contexts seen often stay anyway: a longer one may differ where this one doesn't.
    kept = (F.col("above") != LEFT_OUT) & (F.col("total") >= least_count) & (differs | (F.col("total") >= OFTEN))
    # A frequent context only extends a frequent one, which occurs at least as often.
    level = level.withColumn("state", F.when(~kept, LEFT_OUT).when(F.col("total") >= frequent, FREQUENT).otherwise(RARE))
    level = level.select("context", "state", "above", "total", "kinds", F.explode("each").alias("e"))
    unseen = F.col("kinds") / (F.col("total") + F.col("kinds"))  # followers are new as often as they were so far (Witten and Bell)
    chance = F.when(F.col("state") == LEFT_OUT, F.col("e.before")).otherwise(F.col("e.n") / (F.col("total") + F.col("kinds")) + unseen * F.col("e.before"))
    return level.select("e.key", "context", "state", "above", chance.alias("chance"), unseen.alias("unseen"))


@dataclass(frozen=True)
class LanguageModel:
    """``vocabulary`` (key, n) has every training word by its hash.

    ``tree`` has the frequent contexts; ``levels[d]`` has what followed each
    context of d characters, kept or not.
    ``tokens`` counts words and one end for each training text, ``distinct``
    the different ones.
    """

    tree: SuffixTree
    vocabulary: DataFrame = field(repr=False)
    levels: list[DataFrame] = field(repr=False)
    characters: int
    texts: int
    tokens: int
    distinct: int

    def chances(self, grams: DataFrame) -> DataFrame:
        """log10 probability (``chance``) of the last character of at least every ``key`` of ``grams`` after the others."""
        known = self.levels[DEPTH].select("key", F.log10("chance").alias("chance"))
        new = grams.select("key").distinct().join(known, "key", "left_anti")

        # Shorter endings give the chance, and each kept context in which the character is new lowers it.
        def tagged(tag: int, key: Column) -> Column:
            return key.bitwiseOR(F.lit(tag << 48)).alias("part")

        parts, asked = [], []
        for depth, level in enumerate(self.levels):
            if depth < DEPTH:
                parts.append(level.select(tagged(depth, F.col("key")), F.log10("chance").alias("value")))
                asked.append(F.struct(F.lit(depth).alias("depth"), F.lit(False).alias("lowers"), tagged(depth, _last(F.col("key"), depth + 1))))
            if depth:
                parts.append(level.where(F.col("state") != LEFT_OUT).select(tagged(8 + depth, F.col("context")), F.log10("unseen").alias("value")).distinct())
                asked.append(F.struct(F.lit(depth).alias("depth"), F.lit(True).alias("lowers"), tagged(8 + depth, _last(F.shiftright("key", 8), depth))))
        found = new.select("key", F.explode(F.array(*asked)).alias("ask")).select("key", "ask.*").join(reduce(DataFrame.union, parts), "part")
        found = found.groupBy("key").agg(
            F.max(F.when(~F.col("lowers"), F.struct("depth", "value"))).alias("best"),
            F.collect_list(F.when(F.col("lowers"), F.struct("depth", "value"))).alias("lower"),
        )
        longer = F.filter("lower", lambda x: x["depth"] > F.coalesce("best.depth", F.lit(0)))
        never = F.lit(-float(np.log10(self.characters + 256)))
        return known.union(found.select("key", F.aggregate(longer, F.coalesce("best.value", never), lambda total, x: total + x["value"])))


def fit(training: DataFrame, frequent_share: float = FREQUENT_SHARE, least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN) -> LanguageModel:
    """Learn from the column ``text`` of every row; null is an empty text."""
    spark = training.sparkSession
    folder = run_dir(spark, "suffixtree")
    counted = training.select("text").mapInArrow(_count, "kind int, key long, n long")
    counts = write_and_read(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), f"{folder}/counts")
    sizes = {r["kind"]: (r["n"], r["keys"]) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("keys")).collect()}
    texts, (words, distinct), (characters, _) = sizes.get(TEXT, (0, 0))[0], sizes.get(WORD, (0, 0)), sizes.get(GRAM, (0, 0))
    grams = counts.where(F.col("kind") == GRAM).select("key", "n")
    first = grams.groupBy(_last(F.col("key"), 1).alias("key")).agg(((F.sum("n") + 1) / (characters + 256)).alias("chance"))
    first = first.select("key", F.lit(0).cast("long").alias("context"), F.lit(FREQUENT).alias("state"), F.lit(FREQUENT).alias("above"), "chance", F.lit(1.0).alias("unseen"))
    levels = [write_and_read(first, f"{folder}/0")]
    for depth in range(1, DEPTH + 1):
        levels.append(write_and_read(_grow(levels[-1], grams, depth, frequent_share * characters, least_count, least_gain), f"{folder}/{depth}"))
    held = [level.where(F.col("state") == FREQUENT).select("key", "chance", "unseen").toArrow() for level in levels]
    rare = [level.where((F.col("state") == RARE) & (F.col("above") == FREQUENT)).select("context").distinct().toArrow()["context"].to_numpy() for level in levels]
    vocabulary = counts.where(F.col("kind") == WORD).select("key", "n")
    return LanguageModel(build(held, rare, characters), vocabulary, levels, characters, texts, words + texts, distinct + (texts > 0))


def score(model: LanguageModel, docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in
    the training texts), ``base_score`` (log10 probability under add-one
    unigrams) and ``score`` (log10 probability under the tree). Null and empty
    texts have only their end. Frequent words and contexts are looked up where
    the text is read, the others by a join.
    """
    spark = docs.sparkSession
    frequent = F.col("n") * frequent_words >= model.tokens  # so there are no more than frequent_words
    table = model.vocabulary.where(frequent).toArrow()
    order = np.argsort(table["key"].to_numpy())
    keys, logs = table["key"].to_numpy()[order], np.log10(table["n"].to_numpy()[order] + 1.0)
    held = spark.sparkContext.broadcast((model.tree, keys, logs))

    @F.arrow_udf("words bigint, known bigint, logs double, score double, rare array<bigint>, grams array<bigint>")
    def scored(column: pa.Array) -> pa.Array:
        tree, keys, logs = held.value
        parts = []
        for texts in slices(column):
            hashes, first = word_hashes(texts, NON_SPACE)
            hashes = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            found = np.concatenate([[0], np.cumsum(known)])
            gained = np.concatenate([[0.0], np.cumsum(np.where(known, logs[at], 0.0) if len(keys) else np.zeros(len(hashes)))])
            rare = pa.ListArray.from_arrays(pa.array((first - found[first]).astype(np.int32)), pa.array(hashes[~known]))
            scores, after_rare, each = tree.walk(texts)
            grams = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(each)]).astype(np.int32)), pa.array(after_rare))
            columns = [pa.array(np.diff(first)), pa.array(np.diff(found[first])), pa.array(np.diff(gained[first])), pa.array(scores), rare, grams]
            parts.append(pa.StructArray.from_arrays(columns, names=["words", "known", "logs", "score", "rare", "grams"]))
        return pa.concat_arrays(parts)

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scored("text").alias("s")).select("doc_id", "row", "s.*")
    rows = write_and_read(rows, f"{run_dir(spark, 'suffixtree')}/rows")
    rare = rows.select("row", F.explode("rare").alias("key")).join(model.vocabulary.where(~frequent), "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    grams = rows.select("row", F.explode("grams").alias("key"))
    grams = grams.join(model.chances(grams), "key").groupBy("row").agg(F.sum("chance").alias("more_score"))
    end = float(np.log10(model.texts + 1))
    per_token = float(np.log10(model.tokens + model.distinct + 1))
    tokens, known = F.col("words") + 1, F.col("known") + F.coalesce("more", F.lit(0)) + int(model.texts > 0)
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end - tokens * per_token
    total = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    rows = rows.drop("rare", "grams").join(rare, "row", "left").join(grams, "row", "left")
    return rows.select("doc_id", tokens.alias("n_tokens"), known.alias("n_known"), base.alias("base_score"), total.alias("score"))
