"""Small corpus fixtures shared by the corpus operator tests."""

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Return edge-case texts with a duplicate row, null IDs and columns that collide with operator column names."""
    colliding_cols = [
        "id",
        "row",
        "score",
        "label",
        "fingerprint",
        "component",
        "spans",
        "matches",
        "hash",
        "shard",
        "`a.b`",
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (None, EDGE_CASE_TEXTS[5]),
        (None, "a text with no id"),
        (None, None),
    ]
    schema = ", ".join(
        ["doc_id long, text string", *[f"{name} string" for name in colliding_cols]]
    )
    return frame(
        schema, *[(*row, *["mine"] * (len(colliding_cols) - 1), None) for row in rows]
    )


@pytest.fixture(scope="session")
def malformed_docs(frame):
    """Return a single document whose text is deliberately invalid UTF-8."""
    binary_df = frame("doc_id long, data binary", (0, b"broken \xff\xfe bytes \xc3"))
    return binary_df.selectExpr("doc_id", "cast(data AS string) AS text")
