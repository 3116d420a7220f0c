"""Small corpora made up for the tests, with odd rows in them."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"


@pytest.fixture(scope="session")
def rows():
    """Documents with copies, near copies, shared passages, nulls and one very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéü", k=draw.randint(2, 7))) for _ in range(900)]

    def text(n):
        return " ".join(draw.choices(words, k=n)).capitalize() + "."

    passage = text(40)
    texts = [text(draw.randint(12, 120)) for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[1].upper(), texts[1] + " end", texts[2].replace(" ", "  ")]
    texts += [f"{text(15)}\n{passage}\n{text(9)}" for _ in range(8)]
    near = texts[3].split()
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1:]) for i in (0, 5, len(near) - 1)]
    texts += [None, None, "", " \t\n", "one", "a b", "a b", "ab " * 300, "\x00 x\x00", "日本語 😀",
              " ".join(texts[:40]) * 3]
    return [(i, t, (None, "en", "de")[i % 3], (None, "s1", "s2", "s3")[i % 4], "x", "y")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
