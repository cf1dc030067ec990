"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each letter,
and the Viterbi recursion carries only the best score and its number of pieces
from letter to letter. Of equal scores the one whose last piece is longest
wins, as in the ``tokenizers`` library. A letter that no piece covers scores ten
below the worst piece and counts as its UTF-8 bytes.

Spaces become the letter ``▁``, and one stands before the text. Where no piece
continues from other letters into ``▁`` or holds a line break, texts fall into
stretches that are counted once each and remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Stretches whose counts a task remembers at a time.
REMEMBERED = 500_000


def pieces_of(path: str) -> dict[str, float]:
    """Text pieces of a SentencePiece model file, with their scores."""
    model = SentencePieceProcessor(model_file=path)
    plain = (
        n for n in range(model.get_piece_size())
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))
    )
    return {model.id_to_piece(n): model.get_score(n) for n in plain}


class UnigramCounter:
    def __init__(self, pieces: dict[str, float]):
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.letters = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        separable = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces)
        self.stretches = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if separable else r"(?s).+")
        self.counted: dict[str, int] = {}

    def count_stretch(self, text: str) -> int:
        """Number of pieces on the best path through the text."""
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(text)
        matches = self.matcher.iter(text)
        following = next(matches, None)
        for end, letter in enumerate(text):
            score, count = float("-inf"), 0
            while following is not None and following[0] == end:  # the longest piece comes first
                length, own = following[1]
                before = best[end + 1 - length]
                if before[0] + own > score:
                    score, count = before[0] + own, before[1] + 1
                following = next(matches, None)
            if letter not in self.letters and best[end][0] + self.unknown > score:
                score, count = best[end][0] + self.unknown, best[end][1] + len(letter.encode())
            best[end + 1] = (score, count)
        return best[-1][1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        stretches = self.stretches.findall(SPACE + text.replace(" ", SPACE))
        if len(self.counted) > REMEMBERED:
            self.counted.clear()
        for stretch in set(stretches).difference(self.counted):
            self.counted[stretch] = self.count_stretch(stretch)
        return sum(map(self.counted.__getitem__, stretches))


@lru_cache(maxsize=2)
def _counter(file_name: str) -> UnigramCounter:
    return UnigramCounter(pieces_of(SparkFiles.get(file_name)))


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Tokens of each whole text; a NULL or empty one has none."""
    spark.sparkContext.addFile(model_path)
    file_name = model_path.rsplit("/", 1)[-1]

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(file_name)
        return pd.Series([counter.count(text) for text in texts], dtype="int64")

    return count(text)
