"""Language identification by prediction by partial matching (PPM).

One byte context tree per language predicts each byte from up to three bytes
before it. Where a context has not met a byte, an escape probability leads to
the next shorter context and at last to all 256 bytes alike. The trees are
frozen after learning; the language whose tree gives a text the shortest code
is the answer.

Texts are lower-cased, and whatever ASCII has besides letters counts as one
space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes before a byte that its longest context has.
ORDER = 3
#: Bytes whose code lengths are looked up at a time.
SCORED_BYTES = 1 << 18
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def normalised(text: str | None) -> bytes:
    """The bytes that are coded: words between single spaces, with a space at either end."""
    return b" " + b" ".join((text or "").lower().encode().translate(LETTERS).split()) + b" "


def grams(coded: bytes) -> np.ndarray:
    """Each byte after the first, as the last of the four bytes that end there."""
    padded = np.frombuffer(b" " * (ORDER - 1) + coded, np.uint8).astype(np.uint32)
    count = len(padded) - ORDER
    return sum(padded[n : n + count] << np.uint32(8 * (ORDER - n)) for n in range(ORDER + 1))


@dataclass
class ContextTrees:
    """Frozen statistics of all languages: for each context length the code lengths
    of the bytes met there and of the escape, in bits; NaN where a language has none."""

    languages: list[str]
    met: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    escapes: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    known: np.ndarray | None = None
    lengths: np.ndarray | None = None

    @staticmethod
    def learn(counts: pd.DataFrame) -> ContextTrees:
        """counts: ``lang, gram, n``, how often each four bytes stand in a language."""
        trees = ContextTrees(sorted(counts["lang"].unique()))
        language = np.searchsorted(trees.languages, counts["lang"])
        full = counts["gram"].to_numpy(np.int64)
        for order in range(ORDER + 1):
            table = pd.DataFrame({"lang": language, "gram": full & ((1 << 8 * (order + 1)) - 1), "n": counts["n"]})
            table = table.groupby(["lang", "gram"], as_index=False)["n"].sum()
            table["context"] = table["gram"] // 256
            contexts = table.groupby(["lang", "context"], as_index=False).agg(n=("n", "sum"), kinds=("n", "size"))
            table = table.merge(contexts, on=["lang", "context"], suffixes=("", "_all"))
            trees.met.append(trees._by_language(table["gram"], table["lang"], (table["n_all"] + table["kinds"]) / table["n"]))
            escape = (contexts["n"] + contexts["kinds"]) / contexts["kinds"]
            trees.escapes.append(trees._by_language(contexts["context"], contexts["lang"], escape))
        trees.known = np.unique(full).astype(np.uint32)
        trees.lengths = trees.code_lengths(trees.known)
        return trees

    def _by_language(self, keys: pd.Series, language: pd.Series, odds: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        distinct, row = np.unique(keys.to_numpy(np.int64), return_inverse=True)
        bits = np.full((len(distinct) + 1, len(self.languages)), np.nan)
        bits[row, language] = np.log2(odds)
        return distinct, bits

    def code_lengths(self, coded: np.ndarray) -> np.ndarray:
        """Bits for each gram's last byte in its context, a column for each language."""

        def find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
            at = np.searchsorted(table[0], keys)
            at[(at == len(table[0])) | (table[0][np.minimum(at, len(table[0]) - 1)] != keys)] = len(table[0])
            return table[1][at]

        bits = np.full((len(coded), len(self.languages)), 8.0)
        for order in range(ORDER + 1):
            part = coded.astype(np.int64) & ((1 << 8 * (order + 1)) - 1)
            escaped = bits + np.nan_to_num(find(self.escapes[order], part >> 8))
            met = find(self.met[order], part)
            bits = np.where(np.isnan(met), escaped, met)
        return bits

    def text_lengths(self, text: str | None) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        coded, total = normalised(text), np.zeros(len(self.languages))
        for start in range(0, len(coded), SCORED_BYTES):
            # The bytes before a stretch are its first context.
            found = grams(coded[max(0, start - ORDER) : start + SCORED_BYTES])[ORDER - 1 if start else 0 :]
            at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            new = self.known[at] != found
            if new.any():
                total += self.code_lengths(found[new]).sum(0)
                at = at[~new]
            total += self.lengths[at].sum(0)
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the probability; ties go to the first by name."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.text_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(documents: DataFrame, sample: int = 1000) -> ContextTrees:
    """Context trees from about ``sample`` documents of each language, or all if there are fewer.

    Learns from ``text`` and ``lang`` of documents that are not held out and have
    both. The ids' hashes choose the documents, so reruns agree.
    """
    labelled = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return ContextTrees([])
    share = F.create_map(*[F.lit(x) for lang, count in counts.items() for x in (lang, min(1.0, sample / count))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(place < F.element_at(share, F.col("lang"))).where("text IS NOT NULL").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([grams(normalised(text)) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    counted = chosen.mapInPandas(count, "lang string, gram long, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.learn(rows) if len(rows) else ContextTrees([])


def identified(text: Column, trees: ContextTrees) -> Column:
    """``lang_pred`` and ``score`` of each text, as a struct. A text that is NULL or has
    no letter gets ``und`` with score 0."""
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trees.identify(value) for value in texts], columns=["lang_pred", "score"])

    return identify(text)
