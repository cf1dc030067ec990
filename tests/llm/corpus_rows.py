"""Small document tables, made up for the tests, with every kind of odd row."""

from __future__ import annotations

import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the and of to in is that for with was this from they have which river stone light house".split(),
    "de": "der die und das ist nicht ein mit auch werden schön über größe straße fluss stein licht haus".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(seed: int, count: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS[lang])}{pick.choice(['', '', 's', 'en', str(pick.randrange(99))])}" for _ in range(count))


def rows() -> list[tuple]:
    passage = sentence(1000, 70)
    found = [(n, sentence(n, 30 + 5 * n, "de" if n % 3 == 0 else "en"), "de" if n % 3 == 0 else "en", f"s{n % 4}") for n in range(24)]
    found += [(100 + n, f"{sentence(50 + n, 25)}\n{passage}\t {sentence(80 + n, 25)}", "en", "s1") for n in range(6)]
    found += [(200 + n, passage + "!" * n, "en", "hot") for n in range(12)]
    found += [(300, None, "en", "s2"), (301, "", "de", "s2"), (302, " \n\t ", None, "s3"), (303, "1 2 3 ?!", "en", None)]
    found += [(None, sentence(1, 35), "en", "s1"), (None, None, None, None), (304, "Σίσυφος É 字 🎉 \x1c x", None, "s1")]
    found += [(305, sentence(305, 20_000), "en", "s0"), (306, "word " * 3000, "en", "s0")]
    found += [found[2], found[2], found[-1]]
    return [(*row, len(row[1] or "")) for row in found]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(documents):
    """The documents with further columns whose names the operators use themselves."""
    names = (
        "print key size row order document start block word_spans text_sha256 maybe_repeated ids decoded kept_text "
        "component filter_block count text_key text_lines near_group shard id place"
    )
    return documents.selectExpr("*", *[f"doc_id AS `{name}`" for name in names.split()])
