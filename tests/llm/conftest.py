"""Small invented rows for the corpus operators: nulls, blanks, copies and clashing columns."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "river stone lamp green paper music winter garden bridge silver candle forest".split()


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    draw = random.Random(4)
    long = " ".join(draw.choices(WORDS, k=9000))
    some = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(60)]
    return [None, "", " \t\n", "one", "Ünï ß 漢字  x, 'tis", "1234 !!", long, long, *some, *some[:20]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0, and columns named like those the operators add."""
    rows = [(n, t, None if n % 7 == 0 else f"s{n % 3}", "en", "x", "y", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string, size string, component_id int")
