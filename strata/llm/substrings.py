"""Removal of repeated passages, exact to the word.

A window is a fixed number of consecutive words. Each window is filed under its
minimiser, the smallest hash among the short word runs in it. Consecutive
windows mostly share one, so they travel together as one packed string (a
super-k-mer) to the minimiser's bucket. There all windows are sorted, equal
ones meet, and each that also starts earlier has its words removed.

Earlier means a smaller ``doc_id`` (NULL after all others), or an earlier start
under the same ``doc_id``; rows that repeat an id and its text are judged alike.
Windows are judged on the input, not on what is left of it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import free_name, others

#: Words of the runs that minimisers are chosen from.
RUN_WORDS = 3
#: Bytes of text hashed at a time, and packed bytes that a bucket should hold.
SLICE_BYTES = 1 << 21
BUCKET_BYTES = 8 << 20
#: A large corpus is cut into slices up to so many times larger, and so many buckets
#: travel together. Each slice sends a part to nearly every bucket, and there would
#: be far more parts than text otherwise.
MOST_TOGETHER = 4
#: Compression of the packed windows, most of what is shuffled.
PACKED_LEVEL = 5
#: Stands for a NULL ``doc_id``, after all others.
NO_ID = np.iinfo(np.int64).max
SPACE = 32

_random = np.random.default_rng(20)
#: Hash values of the bytes, and odd multipliers for their places in a word,
#: for the words in a run, and twice for the words in a window.
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
PLACES = _random.integers(0, 2**64, 4, np.uint64) | np.uint64(1)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count, base)]))


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 2**64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(31))) * PLACES[0]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hash of each span of values, wherever it stands."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(base, len(values) - 1))])
    return _mixed((sums[ends] - sums[starts]) * _powers(_inverse(base), len(values))[starts])


class Words:
    """The words of texts laid end to end, each text's words joined and closed by a space."""

    def __init__(self, joined: bytes):
        self.joined = joined
        letters = np.frombuffer(joined, np.uint8)
        self.ends = np.flatnonzero(letters == SPACE)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        self.hashes = np.empty(len(self.ends), np.uint64)
        first = 0
        while first < len(self.ends):  # in stretches, to bound the arrays over all bytes
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + SLICE_BYTES)))
            low, high = self.starts[first], self.ends[last - 1]
            self.hashes[first:last] = _spans(
                BYTE_VALUES[letters[low:high]], self.starts[first:last] - low, self.ends[first:last] - low, PLACES[1]
            )
            first = last

    def runs(self, length: int, base: np.uint64) -> np.ndarray:
        """Hash of the ``length`` words that start at each word but the last ones."""
        starts = np.arange(max(0, len(self.hashes) - length + 1))
        return _spans(self.hashes, starts, starts + length, base) if len(starts) else np.empty(0, np.uint64)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _window_starts(counts: np.ndarray, window: int) -> np.ndarray:
    """Places of the words that begin a window inside one text; counts: words by text."""
    inside = np.maximum(counts - window + 1, 0)
    first = np.cumsum(counts) - counts
    return np.repeat(first - (np.cumsum(inside) - inside), inside) + np.arange(inside.sum())


def _packed_windows(ids: np.ndarray, keys: np.ndarray, offsets: np.ndarray, texts: list[bytes], window: int, buckets: int, together: int):
    """``shelf, packed`` for the texts of one slice. Offsets: each text's first word in its document.

    A shelf is ``together`` neighbouring buckets; packed are the parts by bucket.

    Of equal super-k-mers in the slice only the earliest is packed; the words of
    the others are known to be removed, and travel as that.
    """
    counts = np.array([text.count(b" ") for text in texts])
    words = Words(b"".join(texts))
    starts = _window_starts(counts, window)
    if not len(starts):
        return
    least = least_of(words.runs(RUN_WORDS, PLACES[2]), window - RUN_WORDS + 1)[starts]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    length = np.diff(np.append(first, len(starts)))
    begin, end = starts[first], starts[first] + length + window - 1
    text_no = np.searchsorted(np.cumsum(counts), begin, side="right")
    place = begin - (np.cumsum(counts) - counts)[text_no] + offsets[text_no]
    table = pd.DataFrame({"id": ids[text_no], "key": keys[text_no], "start": place, "words": end - begin})
    low, high = words.starts[begin].tolist(), (words.ends[end - 1] + 1).tolist()
    table["packed"] = [words.joined[a:b] for a, b in zip(low, high)]
    table["bucket"] = (least[first] % np.uint64(buckets)).astype(np.int64)
    table = table.sort_values(["id", "start"], kind="stable")
    earliest = table.groupby("packed", sort=False)[["id", "start"]].transform("first")
    later = (earliest["id"] != table["id"]) | (earliest["start"] != table["start"])
    table = table.assign(later=later).sort_values(["bucket", "later"], kind="stable")
    texts, spans = table["packed"].tolist(), table[["id", "key", "start", "words"]].to_numpy(np.int64).T
    named, first = np.unique(table["bucket"].to_numpy(), return_index=True)
    last = np.append(first[1:], len(table))
    known = last - np.add.reduceat(table["later"].to_numpy(np.int64), first)
    shelves: dict[int, dict[int, tuple]] = {}
    for bucket, low, cut, high in zip(named.tolist(), first.tolist(), known.tolist(), last.tolist()):
        part = b"".join(texts[low:cut]), np.ascontiguousarray(spans[:, low:cut]), np.ascontiguousarray(spans[:, cut:high])
        shelves.setdefault(bucket // together, {})[bucket] = part
    compressor = zstandard.ZstdCompressor(PACKED_LEVEL)
    for shelf, parts in shelves.items():
        yield shelf, compressor.compress(pickle.dumps(parts))


def sections(text: str | None, window: int) -> Iterator[tuple[int, bytes]]:
    """The text's words joined by spaces, cut where it is long; sections overlap by a
    window less one word. With each comes the number of words before it."""
    words = (text or "").encode().split()
    step = SLICE_BYTES // 8
    for start in range(0, max(len(words) - window + 1, 0), step):
        yield start, b" ".join(words[start : start + step + window - 1]) + b" "


def repeated_words(documents: DataFrame, window: int) -> DataFrame:
    """``id, key, start, stop``: word spans to remove; spans of a document may overlap.

    ``documents`` has ``id``, ``key`` (a hash of the text) and ``text``.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, 3 * size // BUCKET_BYTES)
    together = min(MOST_TOGETHER, max(1, buckets // 256))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, waiting_bytes = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            ids, keys, offsets, texts = zip(*waiting)
            rows = list(_packed_windows(np.array(ids), np.array(keys), np.array(offsets), list(texts), window, buckets, together))
            if rows:
                names, blobs = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(blobs, pa.binary())], names=["shelf", "packed"])

        for batch in batches:
            for id_, key, text in zip(*(batch.column(name) for name in ("id", "key", "text"))):
                for offset, section in sections(text.as_py(), window):
                    waiting.append((NO_ID if id_.as_py() is None else id_.as_py(), key.as_py(), offset, section))
                    waiting_bytes += len(section)
                    if waiting_bytes >= SLICE_BYTES * together:
                        yield from packed()
                        waiting, waiting_bytes = [], 0
        if waiting:
            yield from packed()

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        by_bucket: dict[int, list] = {}
        for blob in group["packed"]:
            for bucket, part in pickle.loads(zstandard.decompress(blob)).items():
                by_bucket.setdefault(bucket, []).append(part)
        return pd.concat([_later_windows(parts, window) for parts in by_bucket.values()])

    packed = documents.select("id", "key", "text").mapInArrow(pack, "shelf long, packed binary")
    return packed.groupBy("shelf").applyInPandas(judge, "id long, key long, start long, stop long")


def _later_windows(parts: list, window: int) -> pd.DataFrame:
    """Spans of the words under windows that also start earlier, in one bucket."""
    ids, keys, starts, counts = np.concatenate([part[1] for part in parts], axis=1)
    words = Words(b"".join([part[0] for part in parts]))
    begin = _window_starts(counts, window)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - window + 1, 0))
    place = starts[owner] + begin - (np.cumsum(counts) - counts)[owner]
    # Two independent hashes of all words: equal pairs are equal windows.
    one, two = (words.runs(window, base)[begin] for base in (PLACES[2], PLACES[3]))
    order = np.lexsort((place, ids[owner], two, one))
    one, two, owner, place = one[order], two[order], owner[order], place[order]
    new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])[: len(one)]
    winner = np.maximum.accumulate(np.where(new, np.arange(len(one)), 0))
    later = (ids[owner] != ids[owner[winner]]) | (place != place[winner])
    found = pd.DataFrame({"owner": owner[later], "start": place[later]}).sort_values(["owner", "start"])
    fresh = (found["owner"].diff() != 0) | (found["start"].diff() != 1)
    spans = found.groupby(fresh.cumsum()).agg(owner=("owner", "first"), start=("start", "first"), stop=("start", "last"))
    row = spans["owner"].to_numpy(np.int64)
    judged = [ids[row], keys[row], spans["start"].to_numpy(np.int64), spans["stop"].to_numpy(np.int64) + window]
    known = np.concatenate([part[2] for part in parts], axis=1)
    known[3] += known[2]
    gone = np.concatenate([np.array(judged, np.int64).reshape(4, -1), known], axis=1)
    return pd.DataFrame(dict(zip(["id", "key", "start", "stop"], gone)))


def without_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` (the kept words, joined by one
    space) to the documents, in place of columns of that name; a NULL text has no words."""
    id_name, key_name, spans_name = (free_name(documents, name) for name in ("word_id", "word_key", "word_spans"))
    keyed = documents.withColumn(id_name, F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))).withColumn(
        key_name, F.xxhash64("text")
    )
    spans = repeated_words(keyed.select(F.col(id_name).alias("id"), F.col(key_name).alias("key"), "text"), window)
    gathered = spans.distinct().groupBy("id", "key").agg(F.collect_list(F.struct("start", "stop")).alias(spans_name))
    gathered = gathered.withColumnsRenamed({"id": id_name, "key": key_name}).hint("merge")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, spans):
            words = (text or "").encode().split()
            kept = np.ones(len(words), bool)
            for span in gone if gone is not None else ():
                kept[span["start"] : span["stop"]] = False
            left = words if kept.all() else [words[n] for n in np.flatnonzero(kept)]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    result = free_name(documents, "word_result")
    joined = keyed.join(gathered, [id_name, key_name], "left").withColumn(result, keep(F.col("text"), F.col(spans_name)))
    return joined.select(*others(documents, "n_words", "n_removed", "kept_text"), f"{result}.*")
