"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every piece of the vocabulary that ends at
each character; dynamic programming carries the best score and its number of
pieces. Pieces never reach over a white space, so each word is solved alone
and remembered. Scores and ties are settled as unigram tokenizers do: a path
replaces another only if its score is higher, and starts are tried in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
# Python also splits at four separators that are no white space in Unicode.
_SEPARATOR = re.compile("[\x1c-\x1f]")
_WORD = re.compile(r"(?:\S|[\x1c-\x1f])+")
REMEMBERED = 500_000
REMEMBERED_LENGTH = 40


@dataclass
class UnigramCounter:
    """``pieces`` maps each piece to its score (log probability).

    Unknown characters in a row are one token, or one for each of their UTF-8
    bytes with ``byte_fallback``.
    """

    pieces: dict[str, float]
    byte_fallback: bool = False
    known: dict[str, tuple[int, float]] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(self.pieces.values(), default=0.0) - UNKNOWN_PENALTY

    def __reduce__(self):
        return UnigramCounter, (self.pieces, self.byte_fallback)

    def solve(self, word: str) -> tuple[int, float]:
        """Tokens and score of one word, which gets its leading mark here."""
        text = MARK + word
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        if len(self.automaton):
            for end, match in self.automaton.iter(text):
                ends[end].append(match)
        single = [any(length == 1 for length, _ in found) for found in ends]
        # at each place: score, tokens, and whether the last token is unknown
        best = [(0.0, 0, False)]
        for end, found in enumerate(ends, 1):
            top = None
            for length, score in sorted(found, reverse=True):  # the earliest start first
                total = best[end - length][0] + score
                if top is None or total > top[0]:
                    top = (total, best[end - length][1] + 1, False)
            if not single[end - 1]:
                before = best[end - 1]
                total = before[0] + self.unknown
                if top is None or total > top[0]:
                    more = len(text[end - 1].encode("utf-8", "replace")) if self.byte_fallback else int(not before[2])
                    top = (total, before[1] + more, True)
            best.append(top)
        return best[-1][1], best[-1][0]

    def count(self, text: str | None) -> tuple[int, float]:
        """Tokens and score of a text; 0 and 0 for null and blank ones."""
        tokens, score = 0, 0.0
        text = text or ""
        for word in _WORD.findall(text) if _SEPARATOR.search(text) else text.split():
            found = self.known.get(word)
            if found is None:
                found = self.solve(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[word] = found
            tokens += found[0]
            score += found[1]
        return tokens, score


def ranked_pieces(model_file: str) -> tuple[dict[str, float], bool]:
    """Pieces of a SentencePiece model with scores by Zipf's law, and whether it has bytes.

    A model that only ranks its pieces has no probabilities; the chance of the
    piece of rank r is taken as proportional to 1/r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    names = sorted(plain, key=lambda i: (-model.get_score(i), i))
    total = float(np.log(np.sum(1 / np.arange(1, len(names) + 1))))
    return {model.id_to_piece(i): float(-np.log(rank) - total) for rank, i in enumerate(names, 1)}, any(map(model.is_byte, range(model.get_piece_size())))


def count_tokens(counter: UnigramCounter, text: Column) -> Column:
    """Struct of ``tokens`` and ``score`` of every text."""

    @F.arrow_udf("tokens bigint, score double")
    def counted(texts: pa.Array) -> pa.Array:
        rows = [counter.count(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.float64())], names=["tokens", "score"])

    return counted(text)
