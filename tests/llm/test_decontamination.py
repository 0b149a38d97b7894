"""Tests for detecting and removing benchmark contamination. All benchmark items are synthetic."""

import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import plain_words, make_random_text
from tests.support import assert_rows, bag, get_physical_plan
from zonewright.llm.decontamination import (
    ContaminationRule,
    BenchmarkIndex,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = " ".join(f"word{i}" for i in range(20))


def reference_overlap_counts(text, items, window):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(plain_words, items)):
        width = min(window, len(item))
        ngrams = (
            [item[i : i + width] for i in range(len(item) - width + 1)] if item else []
        )
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(str(item_id))
    return len(words), matched_positions, matched_item_ids


# The two long words have the same length and first eight bytes, so their hashes collide.
texts = st.lists(
    st.sampled_from(["a", "B", "é", "-", "collision1", "collision2"]), max_size=12
).map(" ".join)


@settings(deadline=None, max_examples=150)
@given(st.lists(texts, max_size=5), st.lists(texts, max_size=4), st.integers(1, 5))
def test_index_scan_matches_brute_force(docs, items, window):
    index = BenchmarkIndex(
        [str(i) for i in range(len(items))], [item.encode() for item in items], window
    )
    for text, result in zip(
        docs, index.scan([text.encode() for text in docs]).to_pylist(), strict=True
    ):
        positions = {
            pos
            for span in result["spans"]
            for pos in range(span["first_word"], span["end_word"])
        }
        assert (
            result["n_words"],
            positions,
            set(result["item_ids"]),
        ) == reference_overlap_counts(text, items, window)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(texts, max_size=4),
    st.lists(texts, max_size=4),
    st.integers(1, 5),
    st.integers(1, 30),
)
def test_scan_results_are_independent_of_chunk_size(docs, items, window, chunk_bytes):
    index = BenchmarkIndex(
        [str(i) for i in range(len(items))], [item.encode() for item in items], window
    )
    encoded_texts = [text.encode() for text in [*docs, ",".join(docs + items + docs)]]
    assert (
        index.scan(encoded_texts, chunk_bytes).to_pylist()
        == index.scan(encoded_texts).to_pylist()
    )


def test_peak_memory_stays_below_input_size_for_long_text():
    index = BenchmarkIndex(["7"], [PASSAGE.encode()], 13)
    filler = b"no,white,space," * 500_000
    text = filler + PASSAGE.encode() + b"," + filler
    tracemalloc.start()
    try:
        (result,) = index.scan([text], stretch_bytes=1 << 17).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    (span,) = result["spans"]
    assert list(span.values()) == [
        1_500_000,
        1_500_020,
        len(filler),
        len(filler) + len(PASSAGE),
    ]
    assert result["n_words"] == 3_000_020 and peak_bytes < len(text)


def test_flags_contamination_at_five_percent_overlap(corpus, frame):
    ngram_13, ngram_12 = (
        " ".join(PASSAGE.split()[3 : 3 + count]) for count in (13, 12)
    )
    docs = corpus(
        f"{ngram_13.upper()} {make_random_text(1, 247)}",
        f"{ngram_13} {make_random_text(1, 248)}",
        ngram_12,
    )
    result_df = find_contamination(docs, frame(ITEM_SCHEMA, (7, PASSAGE)))
    assert_rows(
        result_df.drop("spans", "item_ids"),
        (0, 260, 13, True),
        (1, 261, 13, False),
        (2, 12, 0, False),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [100, 1 << 20])
def test_splitting_benchmark_broadcast_preserves_spans_and_item_ids(
    corpus, frame, max_broadcast_bytes
):
    items = frame(
        ITEM_SCHEMA,
        (9, PASSAGE),
        (10, PASSAGE),
        (10, "word19, énd"),
        (None, "last"),
        (3, None),
        (4, "?!"),
    )
    docs = corpus(*[f"Första: {PASSAGE} énd. Stays; LAST"] * 2, "clean", None)
    rule = ContaminationRule(max_broadcast_bytes=max_broadcast_bytes)
    first, duplicate, *clean_rows = (
        find_contamination(docs, items, rule).orderBy("doc_id").collect()
    )
    assert [span[:2] for span in first.spans] == [
        (1, 22),
        (23, 24),
    ] and first.item_ids == ["", "10", "9"]
    assert (
        duplicate[1:] == first[1:]
        and [row[2:] for row in clean_rows] == [(0, [], [], False)] * 2
    )
    cleaned_df = remove_benchmark_spans(docs, items, rule)
    assert_rows(
        cleaned_df,
        (0, "Första: . Stays; "),
        (1, "Första: . Stays; "),
        (2, "clean"),
        (3, None),
    )


def test_handles_edge_case_rows_and_empty_tables(odd_docs, malformed_docs, frame):
    items = frame(ITEM_SCHEMA, (1, "Two words"))
    assert bag(drop_contaminated(odd_docs, items)) == bag(
        odd_docs.filter("NOT doc_id <=> 4")
    )
    word_counts_df = find_contamination(odd_docs, items).select("doc_id", "n_words")
    assert_rows(
        word_counts_df,
        *[(doc.doc_id, len(plain_words(doc.text))) for doc in odd_docs.collect()],
    )
    assert bag(drop_contaminated(odd_docs, frame(ITEM_SCHEMA))) == bag(odd_docs)
    assert find_contamination(odd_docs.limit(0), items).isEmpty()
    assert find_contamination(malformed_docs, items).first().n_words == 4


def test_filter_evaluates_udf_once_without_shuffle(corpus, frame):
    plan = get_physical_plan(
        drop_contaminated(corpus(PASSAGE), frame(ITEM_SCHEMA, (1, PASSAGE)))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
