"""Resampling, MinHash groups and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import re
from itertools import combinations
from zlib import crc32

import pytest

from corpus_rows import clashing, documents, no_documents, rows, words_of
from strata.llm import minhash, queries, radix_sort, resampling, vector_codes
from strata.llm import vectors as nearest_vectors


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


# ------------------------------------------------------------------ resampling


def runs_of(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def plain_sample(documents: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [text for _, text in documents]), (t, target)):
        for text in texts:
            for bucket in runs_of(text)[1]:
                counts[bucket] += 1
    big_s, big_t = sum(s) + 10_000, sum(t) + 10_000
    gain = [math.floor(1000 * math.log((b + 1) * big_s / ((a + 1) * big_t))) for a, b in zip(s, t)]
    found = []
    for key, text in documents:
        words, runs = runs_of(text)
        weight = math.floor(sum(gain[b] for b in runs) / len(runs)) if runs else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((key, words, len(runs), weight, score))
    order = sorted((n for n, row in enumerate(found) if row[1] >= 20), key=lambda n: (-found[n][4], found[n][0] is None, found[n][0]))
    rank = {n: place + 1 for place, n in enumerate(order[: 25 * len(order) // 100])}
    return [(key, runs, weight, score, rank.get(n)) for n, (key, _, runs, weight, score) in enumerate(found)]


def by_text(found: list) -> list:
    return sorted(map(tuple, found), key=repr)


def test_sample_equals_plain_version(spark, documents):
    target = ["The river and the STONE house-light.", None, "of the light; of the house"]
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resampled(documents, benchmark).collect()
    assert by_text(found) == by_text(plain_sample([(row[0], row[1]) for row in rows()], target))


def test_long_texts_are_split_between_words(monkeypatch):
    text = " ".join(f"w{n}" for n in range(500)).encode()
    whole = [section.tolist() for _, section in resampling.run_buckets(text, 10_000)]
    monkeypatch.setattr(resampling, "SECTION_BYTES", 50)
    parts = [section.tolist() for _, section in resampling.run_buckets(text, 10_000)]
    assert len(parts) > 10 and sorted(sum(parts, [])) == sorted(sum(whole, []))


def test_radix_sort_is_a_sort(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "CHUNK_ROWS", 50)
    made = [(n * 7919 % 1000 - 500, n * 31 % 17, n) for n in range(1000)] + [(-(1 << 63), 3, 1), ((1 << 63) - 1, 3, 1)]
    frame = spark.createDataFrame(made, "a long, b long, c long").repartition(5)
    found = radix_sort.ranked(frame, [("b", True), ("a", False)]).orderBy("place").collect()
    assert [row["place"] for row in found] == list(range(len(made)))
    assert [(row["a"], row["b"]) for row in found] == [(a, b) for a, b, _ in sorted(made, key=lambda row: (-row[1], row[0]))]


def test_sample_of_odd_tables(spark, documents, no_documents, clashing):
    assert resampling.resampled(no_documents, documents).isEmpty()
    assert resampling.resampled(documents, no_documents).count() == documents.count()
    assert by_text(resampling.resampled(clashing, documents).collect()) == by_text(resampling.resampled(documents, documents).collect())


# ------------------------------------------------------------------ MinHash groups


def shingle_set(text: str | None) -> frozenset:
    words = words_of(lowered(text))
    return frozenset(" ".join(words[n : n + 5]) for n in range(max(1, len(words) - 4))) if words else frozenset()


def plain_groups(documents: list[tuple]) -> list[tuple]:
    sets = [shingle_set(text) for _, text in documents]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    found = []
    for n, (key, _) in enumerate(documents):
        ids = [documents[m][0] for m in range(len(sets)) if group[m] == group[n] and documents[m][0] is not None]
        component = min(ids, default=None)
        found.append((key, len(sets[n]), component, key == component))
    return found


def near_copies() -> list[tuple]:
    """Made-up families: chains whose ends are too far apart to be linked directly, and near misses."""
    found = []
    for family in range(12):
        words = [f"f{family}w{n}" for n in range(60 + 15 * family)]
        for copy in range(9):
            changed = list(words)
            for edit in range(copy // (1 + family % 3)):
                changed[(edit * 11 + family) % len(words)] = f"edit{family % 4}x{edit}"
            found.append((1000 - 10 * family - copy, " ".join(changed).upper() if copy % 4 == 3 else " ".join(changed)))
    return found


def test_groups_equal_all_pairs(spark, documents):
    made = near_copies()
    found = minhash.near_duplicates(spark.createDataFrame(made, "doc_id long, text string").repartition(3)).collect()
    assert by_text(found) == by_text(plain_groups(made))
    assert len({row["component_id"] for row in found}) not in (12, len(made))
    assert by_text(minhash.near_duplicates(documents).collect()) == by_text(plain_groups([(row[0], row[1]) for row in rows()]))


def test_large_groups_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(minhash, "GROUP_LIMIT", 4)
    monkeypatch.setattr(minhash, "BIN_BYTES", 1 << 11)
    made = near_copies()
    found = minhash.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert by_text(found) == by_text(plain_groups(made))


def test_groups_of_odd_tables(documents, no_documents, clashing):
    assert minhash.near_duplicates(no_documents).isEmpty()
    assert by_text(minhash.near_duplicates(clashing).collect()) == by_text(minhash.near_duplicates(documents).collect())


# ------------------------------------------------------------------ vector codes


VECTORS = "vec_id long, embedding array<double>, label int"


def vectors(count: int, width: int = 8) -> list[tuple]:
    made = [(n * 3 % count if count % 3 else n, [math.sin(n * k + k) * (n % 5) for k in range(width)], n % 4 or None) for n in range(count)]
    repeated = [(count + n, made[0][1], 9) for n in range(30)]
    # Made-up rows that take no part.
    return made + repeated + [(900, None, 1), (901, [1.0, None] * (width // 2), 1), (902, [math.nan] * width, 1), (903, [math.inf] * width, 2), (904, [], 2), (905, [1.0] * (width + 4), 2)]


def plain_codes(made: list[tuple], entries: int, rounds: int = 4) -> list[tuple]:
    width = len(made[0][1])
    kept = [
        (key, [math.floor(1024 * x) for x in v], label)
        for key, v, label in made
        if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    size = width // 4
    cut = lambda v: [tuple(v[n * size : (n + 1) * size]) for n in range(4)]
    books = [list(column) for column in zip(*[cut(v) for _, v, _ in sorted(kept, key=lambda row: row[:2])[:entries]])]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((far(part, entry), n) for n, entry in enumerate(book))
    for _ in range(rounds):
        for place, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[nearest(cut(v)[place], book)[1]].append(cut(v)[place])
            books[place] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else entry for m, entry in zip(members, book)]
    coded = [(key, [nearest(part, book) for part, book in zip(cut(v), books)], label) for key, v, label in kept]
    total = {}
    for _, found, label in coded:
        total[label] = total.get(label, 0) + sum(d for d, _ in found)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(key, bytes(n for _, n in found).hex(), sum(d for d, _ in found), total[label], digest) for key, found, label in coded]


@pytest.mark.parametrize("count, entries", [(200, 16), (5, 256)])
def test_codes_equal_plain_version(spark, count, entries):
    made = vectors(count)
    found = vector_codes.compressed(spark.createDataFrame(made, VECTORS).repartition(3), entries=entries).collect()
    assert by_text(found) == by_text(plain_codes(made, entries))


def test_codes_of_odd_tables(spark):
    assert vector_codes.compressed(spark.createDataFrame([], VECTORS)).isEmpty()
    assert vector_codes.compressed(spark.createDataFrame([(None, None, None), (1, None, 2)], VECTORS)).isEmpty()
    nameless = vector_codes.compressed(spark.createDataFrame([(None, [1.0] * 4, None), (None, [2.0] * 4, None)], VECTORS))
    assert [row["error"] for row in nameless.collect()] == [0, 0]
    with pytest.raises(Exception, match="no exact distances"):
        vector_codes.compressed(spark.createDataFrame([(1, [1e30] * 4, 1)], VECTORS))


def test_inexact_scores_are_refused(spark):
    large = spark.createDataFrame([(1, [3e6, 1.0], 1), (2, [3e6, 2.0], 1)], VECTORS)
    with pytest.raises(Exception, match="too large for exact scores"):
        nearest_vectors.nearest(large, large).collect()
    assert nearest_vectors.nearest(large, large, scale=1).where("query_id = 1").first()["score"] == 9_000_000_000_002


# ------------------------------------------------------------------ jobs


def test_jobs_return_their_columns(spark, tmp_path, documents):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.select("doc_id", "text").limit(3).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(vectors(50), VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = {
        queries.importance_sample: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
        queries.similar_documents: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
        queries.vector_compression: "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
    }
    for job, columns in expected.items():
        found = job(spark, str(tmp_path))
        assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == columns
        assert found.count() == (80 if job is queries.vector_compression else documents.count())
