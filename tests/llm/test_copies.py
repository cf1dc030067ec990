"""Exact copies, near copies, repeated passages and recurring lines against brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from corpus_rows import clashing, documents, no_documents, words_of
from pyspark.sql import functions as F

from strata.llm import components, exact_dedup, line_templates, simhash, substrings, suffixes


__all__ = ["clashing", "documents", "no_documents"]


def grouped(pairs):
    """Smallest member of each node's component, by union-find."""
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in parent}


def test_components(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 201), (200, 201)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == grouped(pair for pair in links if pair[0] != pair[1])
    assert found.count() == len(dict(found.collect()))
    assert components.components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_exact_groups(documents, no_documents, clashing):
    rows = documents.collect()
    digest = lambda text: hashlib.sha256("".join(words_of(text)).encode()).hexdigest()
    groups = defaultdict(list)
    for row in rows:
        groups[digest(row.text)].append((-len(row.text or ""), row.doc_id is None, row.doc_id or 0, row.doc_id))
    found = exact_dedup.duplicate_groups(clashing).collect()
    assert Counter((row.doc_id, row.text_sha256) for row in found) == Counter((row.doc_id, digest(row.text)) for row in rows)
    for row in found:
        assert (row.keep_id, row.group_size) == (min(groups[row.text_sha256])[3], len(groups[row.text_sha256]))
    assert Counter(row.text_sha256 for row in found if row.kept) == Counter(groups.keys())
    left = exact_dedup.drop_duplicates(clashing)
    assert left.columns == clashing.columns
    assert Counter(digest(row.text) for row in left.collect()) == Counter(groups.keys())
    assert exact_dedup.duplicate_groups(no_documents).isEmpty() and exact_dedup.drop_duplicates(no_documents).isEmpty()


def test_full_filter_loses_nothing(documents):
    """With one block for all, many texts are compared in vain, and the result is the same."""
    hashed = documents.selectExpr("sha2(coalesce(text, ''), 256) AS sha").repartition(2)
    flagged = exact_dedup.maybe_repeated(hashed, "sha", "maybe").collect()
    counts = Counter(row.sha for row in flagged)
    assert all(row.maybe for row in flagged if counts[row.sha] > 1)
    assert exact_dedup.filter_blocks(10**12) == 32768


def brute_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def near_groups(ids_and_prints):
    ids, prints = zip(*ids_and_prints)
    values = np.array(prints, np.uint64)
    links = [(a, int(b)) for a in range(len(ids)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 4)]
    component = grouped(links)
    least = defaultdict(list)
    for place, root in component.items():
        least[root] += [] if ids[place] is None else [ids[place]]
    return [(ids[place], f"{prints[place]:016x}", min(least[component[place]], default=None)) for place in range(len(ids))]


def test_near_groups(documents, no_documents, clashing):
    rows = documents.collect()
    expected = near_groups([(row.doc_id, brute_fingerprint(row.text)) for row in rows])
    found = simhash.near_duplicates(clashing).collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert simhash.near_duplicates(no_documents).isEmpty()
    left = simhash.keep_one_of_each_group(clashing)
    assert left.columns == clashing.columns
    groups = {(id_, mark): component for id_, mark, component in expected}
    kept = [groups[row.doc_id, f"{brute_fingerprint(row.text):016x}"] for row in left.collect()]
    assert Counter(kept) == Counter(set(groups.values()))
    assert simhash.keep_one_of_each_group(no_documents).isEmpty()


@pytest.mark.parametrize("limit", [8, 8192])
def test_close_links_of_crowded_blocks(spark, monkeypatch, limit):
    """Chains of close fingerprints stay connected, also where their groups are tiled."""
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    random = np.random.default_rng(3)
    prints = {0, 2**63, 2**64 - 1}
    for _ in range(5):
        at = int(random.integers(0, 2**63))
        for _ in range(40):
            for bit in random.integers(0, 64, 3):
                at ^= 1 << int(bit)
            prints.add(at)
    ordered = sorted(prints)
    frame = spark.createDataFrame([(value - 2**64 if value >= 2**63 else value,) for value in ordered], "print long")
    links = simhash.close_links(frame, 4).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in [(a % 2**64, b % 2**64) for a, b in links])
    found = grouped([(a % 2**64, b % 2**64) for a, b in links] + [(value, value) for value in ordered])
    close = [(a, b) for a in ordered for b in ordered if (a ^ b).bit_count() <= 4]
    assert found == grouped(close)


@pytest.mark.parametrize("count", [10, 10**6, 10**10, 10**13])
def test_blocks_are_shared(count):
    masks = [mask % 2**64 for mask in simhash.block_masks(count, 4)]
    random = np.random.default_rng(1)
    for _ in range(200):
        difference = sum(1 << int(bit) for bit in random.choice(64, 4, replace=False))
        assert any(mask & difference == 0 for mask in masks)


def brute_passages(rows, window):
    """Words that a window covers which starts earlier too, by document."""
    order = lambda row: (row.doc_id is None, row.doc_id or 0)
    first, gone = {}, {}
    for row in rows:
        words = words_of(row.text)
        for start in range(len(words) - window + 1):
            place = (*order(row), start)
            key = tuple(words[start : start + window])
            first[key] = min(first.get(key, place), place)
    for row in rows:
        words = words_of(row.text)
        kept = [True] * len(words)
        for start in range(len(words) - window + 1):
            if first[tuple(words[start : start + window])] < (*order(row), start):
                kept[start : start + window] = [False] * window
        left = [word for word, stays in zip(words, kept) if stays]
        gone[row.doc_id, row.text] = (len(words), len(words) - len(left), " ".join(left))
    return gone


@pytest.mark.parametrize("slice_bytes", [1 << 10, 1 << 21])
def test_repeated_passages(documents, no_documents, clashing, monkeypatch, slice_bytes):
    monkeypatch.setattr(substrings, "SLICE_BYTES", slice_bytes)
    expected = brute_passages(documents.collect(), 20)
    found = substrings.without_repeats(clashing, 20).collect()
    assert len(found) == documents.count()
    for row in found:
        assert (row.n_words, row.n_removed, row.kept_text) == expected[row.doc_id, row.text]
    assert substrings.without_repeats(no_documents).isEmpty()


def test_repeated_passages_in_many_buckets(documents, clashing, monkeypatch):
    """Neighbouring buckets travel together, as a slice sends a part to nearly each of them."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0]
    monkeypatch.setattr(substrings, "SLICE_BYTES", 1 << 14)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", max(1, 3 * size // 600))
    packed = substrings._packed_windows(*slice_of(documents), 20, 600, 2)
    assert len({shelf for shelf, _ in packed}) <= 300
    expected = brute_passages(documents.collect(), 20)
    for row in substrings.without_repeats(clashing, 20).collect():
        assert (row.n_words, row.n_removed, row.kept_text) == expected[row.doc_id, row.text]


def slice_of(documents):
    texts = [" ".join(words_of(row.text)).encode() + b" " for row in documents.collect() if words_of(row.text)]
    numbers = np.arange(len(texts))
    return numbers, numbers, np.zeros(len(texts), np.int64), texts


def shared_words(rows):
    """Words under a window of 50 words that stands in another place too, by document."""
    counts = Counter()
    copies = Counter(row.text for row in rows)
    rows = {(row.doc_id, row.text) for row in rows}
    for text in {text for _, text in rows}:
        words = words_of(text)
        counts.update(tuple(words[n : n + 50]) for n in range(len(words) - 49))
    expected = defaultdict(set)
    for doc_id, text in rows:
        words = words_of(text)
        for n in range(len(words) - 49):
            if counts[tuple(words[n : n + 50])] > 1 or copies[text] > 1:
                expected[doc_id].update(range(n, n + 50))
    return expected


def found_words(documents):
    found = defaultdict(set)
    for row in suffixes.repeated_passages(documents).collect():
        found[row.doc_id].update(range(row.start_word, row.stop_word))
    return found


@pytest.mark.parametrize("held", [3, 2048])
def test_shared_passages(documents, no_documents, clashing, monkeypatch, held):
    monkeypatch.setattr(suffixes, "GROUP_SUFFIXES", held)
    assert found_words(clashing) == shared_words(documents.collect())
    assert suffixes.repeated_passages(no_documents).isEmpty()


def test_passages_with_a_common_part(spark):
    """Pairs share 60 words each, 45 of which all pairs have, so others sort between partners."""
    common = " ".join(f"all{n}" for n in range(45))
    texts = []
    for n in range(200):
        own = [f"{n}own{place}" for place in range(40)]
        lead = " ".join(f"pair{n // 2}of{place}" for place in range(15))
        texts.append((n, " ".join([*own[:20], lead, common, *own[20:]])))
    pairs = spark.createDataFrame(texts, "doc_id long, text string")
    assert found_words(pairs) == {n: set(range(20, 80)) for n in range(200)}


def test_windows_of_a_piece_travel_once():
    """Two of three suffixes share a window that the one between them does not have."""
    run = b"".join(b"r%d " % n for n in range(8))
    group = [(run + after, before, key, 2) for key, (after, before) in enumerate([(b"a ", b"l k "), (b"b ", b"n m "), (b"c ", b"l k ")])]
    found = list(suffixes.group_matches(group, 10, whole=False))
    assert sorted(row[:4] for row in found if row[4] is None) == [(0, 0, 10, 2), (2, 0, 10, 0)]
    assert [row[:3] for row in found if row[4] is not None] == [(0, 0, 10), (0, 1, 11), (1, 0, 10), (2, 1, 11)]


def test_shared_passages_on_tables(spark):
    """Every repeated word of the test tables, by brute force."""
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    assert found_words(documents) == shared_words(documents.collect())


def test_line_templates(spark, documents, no_documents, clashing):
    names = "ann bob cid dan eve fay gus hal ian joe kim leo".split()
    texts = [f"login of {name} from host{n} was fine at {n}:00\n{'own' * n} line of {name} number {n}\n\nOk.\nPage {n}" for n, name in enumerate(names)]
    left = line_templates.without_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # "own" lines differ in too many tokens to be a template; short lines go only if they are equal.
    assert {row.kept_text for row in left.collect()} == {text.partition("\n")[2].replace("Ok.\n", "") for text in texts}
    assert {(row.n_lines, row.n_dropped) for row in left.collect()} == {(5, 2)}
    found = line_templates.without_recurring_lines(clashing).collect()
    assert Counter(row.text for row in found) == Counter(row.text for row in documents.collect())
    assert all(row.kept_text == row.text for row in found if not row.n_dropped)
    assert line_templates.without_recurring_lines(no_documents).isEmpty()


@pytest.mark.parametrize("count", [60, 600, 2000])
def test_line_template_at_any_size(spark, count):
    """Fields stay fields when each of their values recurs as well."""
    texts = [f"Posted by user {chr(65 + n % 20)} in the {chr(65 + n // 20 % 20)} section\nText {'own ' * n}" for n in range(count)]
    left = line_templates.without_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert Counter(row.n_dropped for row in left.collect()) == {1: count}


def test_lines_alike_in_one_text(spark):
    """Many wordings in few texts do not make a template recur."""
    lines = "\n".join(f"The price of {chr(65 + n)} went up again" for n in range(20))
    texts = [(n, f"{lines}\n{n * 'x'}") for n in range(9)]
    left = line_templates.without_recurring_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert all(row.n_dropped == 0 for row in left.collect())


def test_on_tables(spark):
    """Every group of the test tables, by brute force."""
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    rows = documents.collect()
    expected = near_groups([(row.doc_id, brute_fingerprint(row.text)) for row in rows])
    assert Counter(map(tuple, simhash.near_duplicates(documents).collect())) == Counter(expected)
    passages = brute_passages(rows, 20)
    for row in substrings.without_repeats(documents, 20).collect():
        assert (row.n_words, row.n_removed, row.kept_text) == passages[row.doc_id, row.text]
