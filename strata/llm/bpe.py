"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has exactly one encoding, so it has exactly one last
token. An Aho-Corasick automaton lists the vocabulary entries that end at each
position; among them, the last token of the prefix is the one that is
compatible with the last token of what lies before it. Back-pointers from the
end of the word then give the token ids, equal to those of the ``tokenizers``
library. Two tokens are compatible when no merge ever joins them across their
border.

The tokenizer file must describe lower-casing BPE with ``</w>`` word ends.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from strata.llm.common import free_name

WORD_END = "</w>"
#: What stands for the word end inside the automaton: no byte maps to it.
END_MARK = "\n"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Control characters that Python alone takes for white space.
CONTROLS = re.compile(r"[\x1c-\x1f]")
#: Anything outside long-settled letters, marks and punctuation.
UNSETTLED = re.compile(r"[^\x00-\u0233\u0400-\u0481\u2010-\u2027\u2030-\u205e\u3000-\u3002\u4e00-\u9fa5\uac00-\ud7a3]")
#: Characters that stand for their own byte.
PLAIN = re.compile(r"[!-~]*")
#: Words whose encoding a task remembers at a time.
REMEMBERED_WORDS = 100_000
#: Documents per returned Arrow batch, which bounds what a task holds.
ROWS_PER_BATCH = 256


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    letters from code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordBpe:
    """One tokenizer: encodes texts to ids and decodes ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {number: token for token, number in (vocabulary | self.special).items()}
        self.letters = byte_letters()
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(map(tuple, spec["model"]["merges"])):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            self.parts[token] = (rank, *pair)
        self.matcher = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            text = token.removesuffix(WORD_END) + END_MARK if token.endswith(WORD_END) and token != WORD_END else token
            self.matcher.add_word(text, (len(text), number))
        self.matcher.make_automaton()
        self.split = regex.compile(SPLIT_PATTERN)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.borders: dict[tuple[int, int], bool] = {}
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.path = path

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that touch one edge of the token while it is being merged,
        each with the rank of the merge that ends it. side: 1 left, 2 right."""
        pieces, until = [], float("inf")
        while True:
            pieces.append((token, until))
            if token not in self.parts:
                return pieces
            until, token = self.parts[token][0], self.parts[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when they stand side by side."""
        known = self.borders.get((left, right))
        if known is None:
            # Equal ranks merge from left to right: the left piece's own merge comes first.
            known = not any(
                (rank := self.merged.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 2)
                for b, b_until in self._edge(right, 1)
            )
            if len(self.borders) >= 2 * REMEMBERED_WORDS:
                self.borders.clear()
            self.borders[left, right] = known
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        return self._encode_letters(word if PLAIN.fullmatch(word) else "".join([self.letters[b] for b in word.encode()]))

    def _encode_letters(self, letters: str) -> tuple[int, ...]:
        text = letters + END_MARK
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, (length, token) in self.matcher.iter(text):
            end += 1
            if last[end] is None:
                start = end - length
                if start == 0 or ((before := last[start]) is not None and self.compatible(before[1], token)):
                    last[end] = (start, token)
        ids, at = [], len(text)
        while at:
            at, token = last[at]
            ids.append(token)
        return tuple(reversed(ids))

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of the words in a stretch without white space."""
        words = self.split.findall(chunk)
        if len(words) == 1:
            return self.encode_word(words[0])
        return tuple(chain.from_iterable([self._remembered(word) for word in words]))

    def _remembered(self, chunk: str) -> tuple[int, ...]:
        ids = self.recent.get(chunk)
        if ids is None:
            ids = self.recent[chunk] = self.older.get(chunk) or self._encode_chunk(chunk)
        return ids

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _encode_rare(self, text: str) -> list[int]:
        """Letters that Unicode versions class differently: the library splits the words."""
        library = self.library
        ids: list[int] = []
        for word, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text)):
            ids.extend(self._encode_letters(word))
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split_special.split(text) if "<|" in text else (text,):
            if piece in self.special:
                ids.append(self.special[piece])
            elif not piece.isascii() and UNSETTLED.search(piece) or CONTROLS.search(piece):
                ids.extend(self._encode_rare(piece))
            else:
                # Letter by letter: a sigma at a word's end gets no form of its own.
                folded = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                chunks = folded.lower().split()
                if len(self.recent) > REMEMBERED_WORDS:
                    self.older, self.recent = self.recent, {}
                for chunk in set(chunks).difference(self.recent):
                    self._remembered(chunk)
                ids.extend(chain.from_iterable(map(self.recent.__getitem__, chunks)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by a space, as a file without a decoder asks."""
        return " ".join([self.strings[token] for token in ids])


@lru_cache(maxsize=2)
def _tokenizer(file_name: str) -> WordBpe:
    return WordBpe(SparkFiles.get(file_name))


def encode_documents(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Adds ``ids array<int>`` and ``decoded string`` to the documents.

    Whole texts are encoded; NULL counts as empty. Strings of special tokens in a
    text become those tokens. A column that has one of the new names already is
    kept, and the new one gets a trailing underscore.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    file_name = tokenizer_path.rsplit("/", 1)[-1]
    ids_name, decoded_name = free_name(documents, "ids"), free_name(documents, "decoded")
    schema = T.StructType(
        [*documents.schema.fields, T.StructField(ids_name, T.ArrayType(T.IntegerType())), T.StructField(decoded_name, T.StringType())]
    )
    position = documents.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file_name)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                ids = [tokenizer.encode(value or "") for value in batch.column(position).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, count=int(ends[-1]))
                columns = [*batch.columns, pa.ListArray.from_arrays(ends, flat), pa.array(map(tokenizer.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in schema])

    return documents.mapInArrow(encode, schema)
