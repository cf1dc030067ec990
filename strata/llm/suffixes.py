"""Passages that stand in the corpus more than once, by a sparse suffix array.

Only suffixes at content-selected places are kept: where the hash of a short
word run is the smallest among its neighbours. Equal passages select equal
places, so any passage of the wanted length has one in common with its copies.
Suffixes whose run is unique are dropped, the rest sorted by their text and
compared with their neighbours, and matches are extended to the left and right.
Suffixes that match further to the left can be kept apart by others in the sorted
order. So the windows around a run that the suffix before does not share are matched
as well: at once where all suffixes with the run lie in one partition, else by digest.

Each row counts under its ``doc_id`` and text. NULL texts have no words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import settled, word_count
from strata.llm.substrings import PLACES, SLICE_BYTES, Words, least_of, sections

#: Words of the runs that places are chosen by.
RUN_WORDS = 8
#: Suffixes with the same run that are held at a time.
GROUP_SUFFIXES = 2048
#: Suffixes in the sample, for each partition, that the partitions' limits are taken from.
SAMPLED_SUFFIXES = 20
ORDER = ["after", "before", "key", "place"]
MATCH = ["key", "start", "stop", "other"]


def chosen_places(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and run hash of each run that is the smallest of some ``width`` neighbours."""
    counts = np.array([text.count(b" ") for text in texts])
    runs = Words(b"".join(texts)).runs(RUN_WORDS, PLACES[2])
    if len(runs) < width:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    least = least_of(runs, width)
    text_no = np.repeat(np.arange(len(texts)), counts)
    # Windows over a border between texts choose nothing.
    least[text_no[: len(least)] != text_no[width + RUN_WORDS - 2 :]] = 0
    padding = np.zeros(width - 1, np.uint64)
    highest = ~least_of(~np.concatenate([padding, least, padding]), width)
    place = np.flatnonzero((highest == runs) & (runs > 0))
    return text_no[place], place - (np.cumsum(counts) - counts)[text_no[place]], runs[place]


def _places(documents: DataFrame, width: int) -> DataFrame:
    """``key, place, run`` of all chosen places."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, waiting_bytes = [], 0

        def chosen() -> pa.RecordBatch:
            keys, offsets, texts = zip(*waiting)
            text_no, place, run = chosen_places(list(texts), width)
            columns = np.array(keys)[text_no], place + np.array(offsets)[text_no], run.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["key", "place", "run"])

        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                for offset, section in sections(text.as_py(), width + RUN_WORDS - 1):
                    waiting.append((key, offset, section))
                    waiting_bytes += len(section)
                    if waiting_bytes >= SLICE_BYTES:
                        yield chosen()
                        waiting, waiting_bytes = [], 0
        if waiting:
            yield chosen()

    return documents.select("key", "text").mapInArrow(choose, "key long, place long, run long")


def _cut(text: bytes, places: np.ndarray, least_words: int) -> Iterator[tuple[bytes, bytes, int]]:
    """From each place on ``least_words`` words, then the words before it in reverse, and the place.

    The words before are those that a window may have besides the run. Each word is closed by a
    space, so that whatever sorts between two suffixes has their common words.
    """
    words = text.split()
    forward, backward = b" ".join(words) + b" ", b" ".join(reversed(words)) + b" "
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    stop = starts[np.minimum(places + least_words, len(words))]
    first = starts[np.maximum(places - (least_words - RUN_WORDS), 0)]
    size = len(forward)
    for place, low, here, high in zip(places.tolist(), first.tolist(), starts[places].tolist(), stop.tolist()):
        yield forward[here:high], backward[size - here : size - low], place


def _suffixes(documents: DataFrame, places: DataFrame, least_words: int, limits: list[tuple]) -> DataFrame:
    """``after, before, key, place`` of each place, and the ``part`` between two ``limits`` that it sorts into."""
    gathered = places.groupBy("key").agg(F.collect_set("place").alias("places"))
    texts = documents.select("key", "text").dropDuplicates(["key"]).join(gathered.hint("merge"), "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, waiting_bytes = [], 0

        def table() -> pa.RecordBatch:
            part = [bisect_right(limits, suffix) for suffix in waiting]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in (*zip(*waiting), part)], names=[*ORDER, "part"])

        for batch in batches:
            for key, text, found in zip(*(batch.column(name) for name in ("key", "text", "places"))):
                key = key.as_py()
                for after, before, place in _cut(text.as_py().encode(), found.values.to_numpy(), least_words):
                    waiting.append((after, before, key, place))
                    waiting_bytes += len(after) + len(before)
                    if waiting_bytes >= SLICE_BYTES:
                        yield table()
                        waiting, waiting_bytes = [], 0
        if waiting:
            yield table()

    return texts.mapInArrow(cut, "after binary, before binary, key long, place long, part long")


def _sorted_suffixes(documents: DataFrame, places: DataFrame, least_words: int) -> DataFrame:
    """All suffixes in sorted order, dealt to partitions by limits from a sample of the texts."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = SAMPLED_SUFFIXES * parts / max(1, places.count())
    # Few places each of many texts, so that no long text sets the limits.
    texts_share = min(1.0, 100 * share)
    some_texts = F.pmod("key", F.lit(1_000_000)) <= int(1_000_000 * texts_share)
    some_places = F.pmod(F.xxhash64("key", "place"), F.lit(1_000_000)) <= int(1_000_000 * share / texts_share)
    sample = _suffixes(documents.where(some_texts), places.where(some_texts & some_places), least_words, [])
    sample = sample.select(*ORDER).collect()
    ordered = sorted((bytes(row.after), bytes(row.before), row.key, row.place) for row in sample)
    limits = [ordered[len(ordered) * n // parts] for n in range(1, parts)] if ordered else []
    suffixes = _suffixes(documents, places, least_words, limits)
    return suffixes.repartitionById(parts, F.col("part").cast("int")).select(*ORDER).sortWithinPartitions(*ORDER)


def shared_words(one: bytes, other: bytes) -> int:
    """Words that two texts have in common from the start, each closed by a space."""
    length = min(len(one), len(other))
    differing = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return one.count(b" ", 0, length - (differing.bit_length() + 7) // 8)


def _most_shared(texts: list[bytes]) -> list[int]:
    """For each text the most words that any other one shares with it from the start."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    shared = [0, *(shared_words(texts[a], texts[b]) for a, b in zip(order, order[1:])), 0]
    most = [0] * len(texts)
    for rank, place in enumerate(order):
        most[place] = max(shared[rank], shared[rank + 1])
    return most


def group_matches(group: list[tuple], least_words: int, whole: bool) -> Iterator[tuple]:
    """``key, start, stop, other, window`` of what sorted suffixes with one run have in common.

    Unless the group is ``whole``, others with the run lie elsewhere. Windows that those may
    share come with their digest and without ``other``, each window once for the group.
    """
    after, before, keys, places = zip(*group)
    right = [0, *map(shared_words, after, after[1:]), 0]
    left = [0, *map(shared_words, before, before[1:])]
    for n in range(1, len(group)):
        if right[n] + left[n] >= least_words:
            for one, other in ((n - 1, n), (n, n - 1)):
                yield keys[one], places[one] - left[n], places[one] + right[n], keys[other], None
    if whole and len(group) < 3:
        return
    if whole:
        most_left = _most_shared(list(before))
    else:
        most_left = [text.count(b" ") for text in before]
    met = {}
    for n, most in enumerate(most_left):
        at_edge = not whole and n in (0, len(group) - 1)
        most_right = after[n].count(b" ") if at_edge else max(right[n], right[n + 1])
        if most + most_right < least_words:
            continue
        words = before[n].split()[:most][::-1] + after[n].split()
        for start in range(-most, most_right - least_words + 1):
            if -left[n] <= start and start + least_words <= right[n]:
                continue  # the suffix before has this window too
            window = b" ".join(words[start + most : start + most + least_words])
            span = places[n] + start, places[n] + start + least_words
            if not whole:
                window = blake2b(window, digest_size=16).digest()
                if window not in met:
                    yield keys[n], *span, None, window
            key, *earlier = met.setdefault(window, (keys[n], *span))
            if (key, *earlier) != (keys[n], *span):  # a window may hold its run twice
                yield keys[n], *span, key, None
                yield key, *earlier, keys[n], None


def _matches(ordered: DataFrame, least_words: int) -> DataFrame:
    """What ``group_matches`` finds in each run's suffixes. The first and last run of a
    partition may go on in another one, and very common runs are taken in pieces."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, whole = [], False

        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * len(MATCH) + [pa.binary()]
            columns = zip(*found) if found else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, types)], names=[*MATCH, "window"])

        for batch in batches:
            found = []
            for suffix in zip(*(batch.column(name).to_pylist() for name in ORDER)):
                if group and shared_words(group[-1][0], suffix[0]) < RUN_WORDS:
                    found.extend(group_matches(group, least_words, whole))
                    group, whole = [], True
                elif len(group) == GROUP_SUFFIXES:
                    yield table(list(group_matches(group, least_words, False)))
                    group, whole = group[-1:], False
                group.append(suffix)
            yield table(found)
        if group:
            yield table(list(group_matches(group, least_words, False)))

    return ordered.mapInArrow(compare, "key long, start long, stop long, other long, window binary")


def _window_matches(windows: DataFrame) -> DataFrame:
    """``key, start, stop, other`` of the windows that stand in more than one place."""
    place = F.struct("key", "start")
    ends = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = settled(ends.where("first <> last").select("window", F.col("first.key").alias("one"), F.col("last.key").alias("two")))
    other = F.when(F.col("one") == F.col("key"), F.col("two")).otherwise(F.col("one")).alias("other")
    return windows.join(repeated.hint("merge"), "window").select("key", "start", "stop", other)


def repeated_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id, start_word, stop_word, other_doc_id``: every stretch of a document that is
    covered by passages of at least ``least_words`` words found elsewhere too.

    ``other_doc_id`` is one document that shares part of the stretch. Documents without
    such a passage have no row.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("key"), "text")
    width = least_words - RUN_WORDS + 1
    places = settled(_places(keyed, width).distinct())
    repeated = settled(places.groupBy("run").count().where("count > 1"))
    ordered = _sorted_suffixes(keyed, settled(places.join(repeated.hint("merge"), "run").select("key", "place")), least_words)
    found = settled(_matches(ordered, least_words))
    windows = found.where("window IS NOT NULL").select("key", "start", "stop", "window")
    matches = found.where("window IS NULL").select(*MATCH).unionByName(_window_matches(windows))

    owners = settled(
        keyed.groupBy("key").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("copies"),
            F.max(word_count(F.col("text"))).alias("words"),
        )
    )
    whole = owners.where((F.col("copies") > 1) & (F.col("words") >= least_words)).select(
        "key", F.lit(0).cast("long").alias("start"), F.col("words").alias("stop"), F.col("key").alias("other")
    )
    earlier = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = (F.col("start") > F.coalesce(F.max("stop").over(earlier), F.lit(-1))).cast("int")
    stretches = (
        matches.unionByName(whole)
        .withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(so_far))
        .groupBy("key", "stretch")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("stop_word"), F.min_by("other", "start").alias("other"))
    )
    others = owners.select(F.col("key").alias("other"), "first_id", "last_id")
    named = settled(stretches.join(others, "other").drop("other", "stretch"))
    other_id = F.when(F.col("first_id") == F.col("doc_id"), F.col("last_id")).otherwise(F.col("first_id"))
    return keyed.select("doc_id", "key").join(named.hint("merge"), "key").select(
        "doc_id", "start_word", "stop_word", other_id.alias("other_doc_id")
    )
