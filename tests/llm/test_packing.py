"""Tests for tokenisation and harmonic bin packing."""

import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import bag, get_physical_plan
from zonewright.llm.jobs import PACKING_TOKENIZER, pack_training_sequences, read_table
from zonewright.llm.packing import (
    Segment,
    pack_harmonic_bins,
    pack_documents,
    iter_segment_lengths,
    explode_segments,
)
from zonewright.llm.tokens import TokenizerSpec, get_tokenizer_path


@pytest.fixture(scope="module")
def spec():
    return TokenizerSpec.read(get_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encode(spec):
    return spec.encoder()


@pytest.fixture(scope="module")
def plain_ids(spec):
    tokenizer = Tokenizer.from_str(spec.text)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "\x1c", "\x85", "ab"]
        )
        | st.text()
    )
)
def test_fast_encoder_matches_tokenizer_regardless_of_chunking(
    encode, plain_ids, parts
):
    text = "".join(parts)
    assert encode(text).tolist() == plain_ids(text)
    with mock.patch("zonewright.llm.tokens._STRETCH", 1):
        assert encode(text).tolist() == plain_ids(text)


@pytest.mark.parametrize("unit", [" ", "a", "7", "\n", "!"])
def test_encodes_long_single_character_runs(encode, plain_ids, unit):
    assert encode(unit * 399_999 + "x").tolist() == plain_ids(unit * 399_999 + "x")


def test_supports_other_tokenizer_types():
    spec = TokenizerSpec.read(get_tokenizer_path("word_bpe_49k.json"))
    expected = (
        Tokenizer.from_str(spec.text)
        .encode("Some  Words", add_special_tokens=False)
        .ids
    )
    assert spec.encoder()("Some  Words").tolist() == expected


@settings(deadline=None)
@given(st.integers(1, 10_000), st.integers(1, 2048), st.sampled_from([0, 0.02, 1]))
def test_segment_lengths_preserve_token_count_and_bound_padding(
    num_tokens, capacity, max_padding
):
    lengths = list(iter_segment_lengths(num_tokens, capacity, max_padding))
    assert sum(lengths) == num_tokens and all(
        0 < length <= capacity for length in lengths
    )
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= max_padding * num_tokens
    )
    assert max_padding < 1 or len(lengths) == -(-num_tokens // capacity)


def test_packs_bins_by_size_class_and_merges_leftovers():
    segments = [
        Segment(None, 0, length, np.zeros(length))
        for length in (12, 7, 6, 5, 4, 4, 4, 4, 5, 3)
    ]
    bins = [
        [len(segment.ids) for segment in bin_segments]
        for bin_segments in pack_harmonic_bins(segments, 12)
    ]
    assert bins == [[12], [7], [6, 5], [4, 4, 4], [5, 4, 3]]


def test_packs_sample_corpus_losslessly_with_low_padding(spark, small_data, plain_ids):
    ids_by_doc = {
        doc.doc_id: [*plain_ids(doc.text), 1]
        for doc in read_table(spark, small_data, "documents").collect()
    }
    packed_df = pack_training_sequences(spark, small_data)
    segments = packed_df.collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = np.array(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(token_ids)
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(packed_df)


def test_packs_edge_case_rows(odd_docs, malformed_docs, spec, plain_ids):
    expected = defaultdict(Counter)
    actual = defaultdict(Counter)
    for doc in odd_docs.collect():
        expected[doc.doc_id].update([*plain_ids(doc.text), 1])
    for segment in explode_segments(pack_documents(odd_docs, spec, end_id=1)).collect():
        actual[segment.doc_id].update(np.frombuffer(segment.ids, "<u4").tolist())
    assert actual == expected
    assert pack_documents(odd_docs.limit(0), spec, end_id=1).isEmpty()
    assert pack_documents(malformed_docs, spec, end_id=1).count() == 1


def test_packing_is_independent_of_row_order_within_partition(frame, spec):
    rows = list(enumerate(EDGE_CASE_TEXTS[:7]))
    forward_df, reversed_df = (
        frame("doc_id long, text string", *order).coalesce(1)
        for order in (rows, rows[::-1])
    )
    results = [
        explode_segments(pack_documents(df, spec, end_id=1, capacity=16))
        for df in (forward_df, reversed_df)
    ]
    assert bag(results[0]) == bag(results[1])
