"""Tests for licence scanning. The notices here are synthetic test data and do not grant any licence."""

import pytest

from tests.llm.texts import plain_words, make_random_text
from tests.support import assert_rows, get_physical_plan
from zonewright.llm.jobs import read_table, scan_document_licences
from zonewright.llm.licence_templates import BASE_PHRASES, NOTICES, LicenceTemplate
from zonewright.llm.licences import LicenceIndex, scan_licences


def reference_licence_stats(text):
    words = plain_words(text)
    phrases = [
        (template.label, plain_words(template.text)) for template in BASE_PHRASES
    ]
    hits = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [i for i, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        len(words),
        len(hits),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def matches(docs, index=None):
    return [
        [match[1:] for match in row.matches]
        for row in scan_licences(docs, index).orderBy("doc_id").collect()
    ]


def test_base_phrase_scan_matches_brute_force(
    spark, small_data, odd_docs, corpus, tmp_path
):
    edge_case_df = corpus(
        "cc by cc BY_cc cc-by by",
        "general x license general public license",
        "ALL\nRIGHTS\treserved: all rights all rights reservedé",
        "cc\N{NO-BREAK SPACE}by rights reserved",
        "cc by " * 5000,
    )
    docs = read_table(spark, small_data, "documents").select("doc_id", "text")
    docs = docs.union(edge_case_df).union(odd_docs.select("doc_id", "text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = scan_document_licences(spark, str(tmp_path))
    assert_rows(
        result_df.drop("labels", "score"),
        *[(doc.doc_id, *reference_licence_stats(doc.text)) for doc in docs.collect()],
    )
    for row in result_df.collect():
        assert (
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            and 0 <= row.score <= 1
        )
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_every_notice_matches_with_full_score(corpus):
    docs = corpus(
        *[
            f"{make_random_text(1, 30)} {notice.text.upper()} {make_random_text(2, 30)}"
            for notice in NOTICES
        ]
    )
    for notice, doc_matches in zip(NOTICES, matches(docs)):
        assert (notice.label, 1.0) in [
            (label, score) for label, _, score in doc_matches
        ]


def test_key_phrases_are_required_and_tolerate_small_offsets(corpus):
    exact, shortened, shifted, distant, other_version, scattered = matches(
        corpus(
            "Licensed under the Apache License, Version 2.0",
            "Apache License 2.0",
            "the Apache License, in its version 2.0",
            "Apache License, and much later in this text something about 2.0",
            "Licensed under the Apache License, Version 1.1",
            "an Apache pilot's license, version 2.0",
        )
    )
    assert exact == [("apache-2.0", 3, 1.0)]
    assert shortened[0][:2] == ("apache-2.0", 0) and shortened[0][2] < shifted[0][2] < 1
    assert distant == other_version == scattered == []


def test_index_selects_words_by_corpus_frequency(corpus):
    template = LicenceTemplate("own", "red green blue black")
    index = LicenceIndex.fit(corpus("red blue", "red", "blue blue", None), [template])
    assert {
        word: entries[0]["offset"] for word, entries in index.postings().items()
    } == {"green": 1, "black": 3}
    assert matches(corpus("so red green blue black", "x green x black"), index) == [
        [("own", 1, 1.0)],
        [],
    ]


def test_handles_column_collisions_empty_tables_and_invalid_templates(
    odd_docs, malformed_docs
):
    assert matches(odd_docs) == [[]] * odd_docs.count()
    assert matches(odd_docs.limit(0)) == [] and matches(malformed_docs) == [[]]
    with pytest.raises(ValueError, match="no part of its text"):
        LicenceIndex.fit(
            odd_docs, [LicenceTemplate("own", "red green", ("blue",))]
        ).scan("text")
