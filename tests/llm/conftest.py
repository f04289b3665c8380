"""Small tables for the corpus operators.  All texts, credentials included, are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key long, id string, size long"
WORDS = {"en": "the river carries small boats under bridges while people watch water flowing past houses".split(),
         "fr": "le fleuve porte des bateaux sous les ponts pendant que nous regardons couler eau devant maisons".split()}


def prose(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(("", "", "s", "x")) for _ in range(n)) + "."


def texts() -> list[tuple]:
    """id, text, language and source: prose, copies, and odd rows (null, empty, blank, repeated, very long)."""
    base = [(i, prose("en" if i % 3 else "fr", 60 + i, i), "en" if i % 3 else "fr", f"s{i % 3}") for i in range(30)]
    near = base[1][1].split()
    near[30] = "changed"
    return [
        *base,
        (30, base[1][1], "en", "s1"),
        (31, " ".join(near), "en", None),
        (32, None, None, "s1"),
        (33, "", "en", "s1"),
        (34, " \n\t ", "en", None),
        (35, "12 34 !!", None, "s2"),
        (36, "Word " * 30000, "en", "s2"),
        (2, base[2][1], "en", "s2"),
        (None, base[4][1], "en", "s1"),
    ]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows above, with further columns whose names operators may use themselves."""
    rows = [(*r, len(r[1] or ""), "r", 1, "x", 7) for r in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
