"""Tests for text batching, chunking and word tokenization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from zonewright.llm.subwords import BAG_BATCH_BYTES, build_ngram_bags
from zonewright.llm.words import (
    BATCH_BYTES,
    WHITESPACE,
    Words,
    chunk_text,
    sum_over_chunks,
    batch_texts,
)

texts = st.lists(st.sampled_from([b" ", b"\n", b"a", b"bc", b"\xff", b"\x00"])).map(
    b"".join
)


@settings(deadline=None)
@given(st.lists(texts), st.none() | st.integers(1, 4))
def test_words_match_builtin_split_with_correct_offsets(input_texts, max_word_bytes):
    step = max_word_bytes or 10**9
    split_words = [
        (text_index, word)
        for text_index, text in enumerate(input_texts)
        for word in text.split()
    ]
    expected = [
        (text_index, word[i : i + step])
        for text_index, word in split_words
        for i in range(0, len(word), step)
    ]
    words = Words.of(input_texts, WHITESPACE, max_word_bytes)
    assert list(zip(words.owners, words.values.to_pylist())) == expected
    spans = zip(words.owners, words.starts, words.starts + words.lengths)
    assert [
        (text_index, input_texts[text_index][start:end])
        for text_index, start, end in spans
    ] == expected


@settings(deadline=None)
@given(st.lists(st.none() | texts), st.integers(1, 9))
def test_batching_and_chunking_preserve_content_and_word_boundaries(input_texts, size):
    batched_texts = [
        text
        for batch in batch_texts(pa.array(input_texts, pa.binary()), size)
        for text in batch
    ]
    assert batched_texts == [text or b"" for text in input_texts]
    for text in batched_texts:
        assert b"".join(chunk_text(text, size)) == text
        assert [
            word for chunk in chunk_text(text, size) for word in chunk.split()
        ] == text.split()


def test_long_text_is_fully_counted_in_bounded_batches():
    def count_words(batch):
        assert sum(map(len, batch)) < 1.1 * BATCH_BYTES
        return Words.of(batch, WHITESPACE).counts

    assert sum_over_chunks(
        [b"one", b"word " * BATCH_BYTES, b""], count_words
    ).tolist() == [1, BATCH_BYTES, 0]
    text_indices, _, counts = build_ngram_bags([b"a", b"a " * BAG_BATCH_BYTES])
    assert np.column_stack([text_indices, counts]).tolist() == [
        [0, 1],
        [1, BAG_BATCH_BYTES],
    ]
