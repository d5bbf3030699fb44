import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def make_docs(spark):
    """Documents from texts (ids count from 0) or (id, text, source) rows."""

    def make(rows):
        rows = [(i, r, "s") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS)

    return make


@pytest.fixture
def prose():
    """Made-up prose: prose(n, seed) has n words, the same for the same seed."""

    def write(n, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))

    return write
