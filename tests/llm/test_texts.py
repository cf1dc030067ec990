"""Languages, token ids, token counts, mixes and vector search, and the whole pipeline."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import clashing, documents, no_documents, words_of
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from strata.llm import bpe, language, mixing, token_counts, vectors

__all__ = ["clashing", "documents", "no_documents"]
TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(count):
    pick = random.Random(5)
    letters = ["aehinrst", "aab ", "it's don't we'll 've", "Éßİσςñ ½²٣字。", "!?.-_#\x1c\x85​\n\t ", "🎉👩‍👩‍👧é"]
    yield from ["", " ", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "!" * 300, "ΣΑΣ ΟΔΟΣ", "\U0001fae8꟝"]
    for _ in range(count):
        alphabet = pick.choice(letters) + pick.choice(letters)
        yield "".join(pick.choice(alphabet) for _ in range(pick.randrange(60)))


def test_word_bpe_equals_the_library():
    own, library = bpe.WordBpe(WORD_BPE), Tokenizer.from_file(WORD_BPE)
    for text in odd_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents(clashing, no_documents):
    library = Tokenizer.from_file(WORD_BPE)
    found = bpe.encode_documents(clashing, WORD_BPE).collect()
    assert len(found) == clashing.count()
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids_ == ids and row.decoded_ == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(no_documents, WORD_BPE).isEmpty()


@pytest.mark.parametrize("small", [False, True])
def test_token_counts_equal_the_library(small):
    pieces = dict.fromkeys(["a", "b", "▁"], -1.0) | dict.fromkeys(["ab", "aa", "ba", "▁a"], -2.0) | {"aab": -3.0}
    pieces = pieces if small else token_counts.pieces_of(PIECES)
    unknown = [("<unk>", 0.0), *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)]]
    library = Tokenizer(models.Unigram([*unknown, *pieces.items()], 0, True))
    own = token_counts.UnigramCounter(pieces)
    for text in odd_texts(2000):
        ids = library.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids if text else []
        assert own.count(text) == len(ids), text


def test_token_count_of_documents(spark, documents, no_documents):
    count = token_counts.token_count(spark, F.col("text"), PIECES)
    own = token_counts.UnigramCounter(token_counts.pieces_of(PIECES))
    assert all(row.n == own.count(row.text) for row in documents.select("text", count.alias("n")).collect())
    assert no_documents.select(count).isEmpty()


def test_held_out_languages(spark):
    documents = spark.read.parquet(f"{TABLES}/documents.parquet")
    trees = language.learn(documents)
    found = documents.select("lang", language.held_out(F.col("doc_id")).alias("held_out"), language.identified(F.col("text"), trees).alias("found"))
    right = [row.lang == row.found.lang_pred for row in found.collect() if row.held_out]
    assert 0.2 < len(right) / documents.count() < 0.3 and np.mean(right) > 0.97


def brute_code_length(counts, coded):
    """Bits of a text by the definition of the escape probabilities, byte by byte."""
    total = 0.0
    for n in range(1, len(coded)):
        chance = 1.0
        for order in range(3, -1, -1):
            context = (b"  " + coded)[n + 2 - order : n + 2]
            seen = counts[context]
            if seen and coded[n] in seen:
                chance *= seen[coded[n]] / (sum(seen.values()) + len(seen))
                break
            chance *= len(seen) / (sum(seen.values()) + len(seen)) if seen else 1
        else:
            chance /= 256
        total -= np.log2(chance)
    return total


def test_code_lengths(spark, monkeypatch):
    monkeypatch.setattr(language, "SCORED_BYTES", 7)
    rows = [(n, text, lang) for n, (text, lang) in enumerate([("the theme of it", "en"), ("das dach ist da", "de")] * 20)]
    trees = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string").where(~language.held_out(F.col("doc_id")))
    counts = {lang: defaultdict(Counter) for lang in ("de", "en")}
    for row in learned.collect():
        coded = language.normalised(row.text)
        for n in range(1, len(coded)):
            for order in range(4):
                counts[row.lang][(b"  " + coded)[n + 2 - order : n + 2]][coded[n]] += 1
    for text in ["the dach", "It is Über-thematic 42!", "x", "thethethethe the das"]:
        expected = [brute_code_length(counts[lang], language.normalised(text)) for lang in trees.languages]
        assert np.allclose(trees.text_lengths(text), expected)


def test_odd_languages(documents, no_documents, clashing):
    for learned in (language.learn(clashing), language.learn(no_documents)):
        for row in documents.select("text", language.identified(F.col("text"), learned).alias("found")).collect():
            assert 0 <= row.found.score <= 1
            if not any(map(str.isalpha, row.text or "")) or not learned.languages:
                assert row.found.lang_pred == "und"


def test_targets():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 300, 3) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 100, 0], [5, 2, 1, 5], 210, 3) == [30.0, 120.0, 60.0, 0.0]
    assert mixing.targets([0], [1], 0, 3) == [0.0]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 1000])
def test_permutations(size):
    orders = [tuple(mixing.permuted(np.arange(size), size, key)) for key in range(4)]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 10 or len(set(orders)) == 4


def test_mix(documents, no_documents, clashing):
    found = mixing.words_taken(clashing, (5, 2, 1), block_words=64).collect()
    again = mixing.words_taken(clashing.repartition(5), (5, 2, 1), block_words=64).collect()
    assert Counter(found) == Counter(again)
    sizes = Counter((row.doc_id, len(words_of(row.text))) for row in documents.collect())
    assert Counter((row.doc_id, row.size) for row in found) == sizes
    assert all(row.taken <= 3 * row.size for row in found)
    by_source = defaultdict(int)
    for row in found:
        by_source[row.source_size, row.target] += row.taken
    assert all(abs(taken - target) <= 64 + 0.1 * target for (_, target), taken in by_source.items())
    mixed = mixing.mixed_documents(documents, (5, 2, 1), block_words=64)
    assert mixed.columns == documents.columns
    texts = Counter()
    for row in mixed.collect():
        texts[row.doc_id] += len(words_of(row.text))
        assert row.n_chars == len(row.text) and len(words_of(row.text)) <= 64
    taken = Counter()
    for row in found:
        taken[row.doc_id] += row.taken
    assert +texts == +taken
    assert mixing.words_taken(no_documents, (5, 2, 1)).isEmpty() and mixing.mixed_documents(no_documents, (1,)).isEmpty()


def test_words_taken_are_counted_in_the_mixed_texts(documents, monkeypatch):
    """With every text cut to one made-up word, a document gives at most one word a pass."""
    monkeypatch.setattr(mixing, "_cut", lambda text, start, block_words: F.array(F.lit("word")))
    found = mixing.words_taken(documents, (5, 2, 1), block_words=64).collect()
    assert max(row.taken for row in found) <= 3 < max(row.size for row in found)


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 60)
    monkeypatch.setattr(vectors, "LEAF_VECTORS", 8)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    random_ = np.random.default_rng(2)
    points = [row.tolist() for row in random_.normal(size=(200, 6)).round(1)] + [[0.5] * 6] * 60
    points += [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [2.0, 1.0]]
    frame = spark.createDataFrame([(n, point, "x") for n, point in enumerate(points)], "vec_id long, embedding array<double>, score string")
    found = vectors.nearest(frame.where("vec_id % 5 = 0"), frame, k=5)
    usable = {n: np.floor(np.array(p) * 256) for n, p in enumerate(points) if p and None not in p and np.isfinite(p).all()}
    expected = set()
    for n, query in usable.items():
        if n % 5 == 0:
            scores = sorted((-int(query @ other), m) for m, other in usable.items() if m != n and len(other) == len(query))
            expected |= {(n, rank + 1, m, -score) for rank, (score, m) in enumerate(scores[:5])}
    assert set(map(tuple, found.collect())) == expected
    assert vectors.nearest(frame.limit(0), frame).isEmpty() and vectors.nearest(frame, frame.limit(0)).isEmpty()


def test_pipeline(spark, documents, no_documents, tmp_path):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "exact copies", "near copies", "source mix", "token ids"]
    for frame in (documents, no_documents):
        docs = frame
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, str(tmp_path))
            if name != "token ids":
                assert docs.columns == documents.columns
            if name == "exact copies":
                assert docs.count() == before.selectExpr(r"regexp_replace(text, '[ \t-\r]', '')").distinct().count()
        assert docs.isEmpty() == frame.isEmpty()
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*documents.columns, "ids", "decoded"]


def test_texts_stay_where_no_language_is_known(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_language(spark, unlabelled, "")
    assert kept.columns == documents.columns
    with_letters = [row.doc_id for row in documents.collect() if any(map(str.isalpha, row.text or ""))]
    assert sorted(map(str, with_letters)) == sorted(str(row.doc_id) for row in kept.collect())
