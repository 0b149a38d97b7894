"""Licence notice detection with a positional inverted index of rare words, using only built-in Spark functions.

Each template is indexed by the words of its first key phrase that are rarest in the corpus, along with their offsets.
Wherever an indexed word occurs in a text, each of its postings votes for the position at which its template would
start. Positions on which a template's postings agree are then verified: the first key phrase must match at its exact
offset, and the others within a few words of theirs. Scanning is row-local, so it needs no shuffle.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.expressions import nested_literal, bind_once
from zonewright.llm.licence_templates import BASE_PHRASES, NOTICES, LicenceTemplate

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII character that lowercases to plain ASCII.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_INDEXED_WORDS = 2

_POSTINGS_TYPE = "map<string, array<struct<template int, offset int, needed int>>>"
_TEMPLATES_TYPE = """array<struct<
    label string, key_phrases array<struct<offset int, words array<string>>>, words array<string>, weights array<double>
>>"""


def tokenize_column(text: Column | str) -> Column:
    """Split a text column into lowercase words. Null text yields an empty array."""
    lowercased = F.lower(
        F.replace(
            F.coalesce(text, F.lit("")),
            F.lit(_KELVIN_SIGN),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    return F.array_remove(F.split(lowercased, _SEPARATORS), "")


def _tokenize_text(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATORS, text.lower()) if word]


def _locate_key_phrases(template: LicenceTemplate) -> list[dict]:
    words = _tokenize_text(template.text)
    key_phrases = []
    for phrase in map(_tokenize_text, template.key_phrases or [template.text]):
        offsets = [
            offset
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        ]
        if not phrase or not offsets:
            raise ValueError(
                f"a key phrase of {template.label} has no words or is no part of its text"
            )
        key_phrases.append({"offset": offsets[0], "words": phrase})
    return key_phrases


@dataclass(frozen=True)
class LicenceIndex:
    """Index of licence templates with the inverse document frequency (IDF) of their words.

    ``slack`` is the maximum distance, in words, between a key phrase and its expected position.
    """

    templates: Sequence[LicenceTemplate]
    idf: dict[str, float]
    slack: int = 3

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        templates: Sequence[LicenceTemplate] = (*BASE_PHRASES, *NOTICES),
        text_column: str = "text",
    ) -> LicenceIndex:
        """Build an index by computing the IDF of each template word over all of ``docs_df``."""
        vocabulary = sorted(
            {word for template in templates for word in _tokenize_text(template.text)}
        )
        doc_words = F.array_distinct(
            F.filter(tokenize_column(text_column), lambda word: word.isin(vocabulary))
        )
        # Add an empty-string sentinel to every document to get the total document count in the same pass.
        words_df = docs_df.select(
            F.explode(F.array_append(doc_words, "")).alias("word")
        )
        doc_freqs = dict(words_df.groupBy("word").count().collect())
        return cls(
            templates,
            {
                w: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(w, 0)))
                for w in vocabulary
            },
        )

    def postings(self) -> dict[str, list[dict]]:
        """Map each indexed word to its postings: the template id, the word's offset and the required vote count.

        Every verifiable notice contains its key phrase words, so the index has no false negatives.
        """
        posting_lists = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            words, phrase = (
                _tokenize_text(template.text),
                _locate_key_phrases(template)[0],
            )
            offsets = range(phrase["offset"], phrase["offset"] + len(phrase["words"]))
            rarest_offsets = sorted(
                offsets, key=lambda offset: -self.idf[words[offset]]
            )[:_INDEXED_WORDS]
            for offset in rarest_offsets:
                posting_lists[words[offset]].append(
                    {
                        "template": template_id,
                        "offset": offset,
                        "needed": len(rarest_offsets),
                    }
                )
        return posting_lists

    def _candidates(self, words: Column) -> Column:
        """Return the ``(template, start)`` candidates that get a vote from every posting of the template."""
        postings = self.postings()
        postings_map = nested_literal(postings, _POSTINGS_TYPE)

        def get_votes(position: Column) -> Column:
            def to_vote(posting: Column) -> Column:
                return posting.withField(
                    "start", position - posting["offset"]
                ).dropFields("offset")

            return F.transform(postings_map[words[position]], to_vote)

        def filter_by_vote_count(votes: Column) -> Column:
            return F.filter(
                votes, lambda vote, i: F.get(votes, i + vote["needed"] - 1) == vote
            )

        hit_positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(list(postings)), i))
        )
        return bind_once(
            F.sort_array(F.flatten(F.transform(hit_positions, get_votes))),
            filter_by_vote_count,
        )

    def _described(self, template: LicenceTemplate) -> dict:
        words = _tokenize_text(template.text)
        weights = [self.idf[word] for word in words]
        return {
            "label": template.label,
            "key_phrases": _locate_key_phrases(template),
            "words": words,
            "weights": weights,
        }

    def _matches(self, words: Column) -> Column:
        templates = nested_literal(
            [self._described(template) for template in self.templates], _TEMPLATES_TYPE
        )

        def matches_at(phrase: Column, position: Column) -> Column:
            return F.when(
                position >= 0, F.slice(words, position + 1, F.size(phrase)) == phrase
            ).otherwise(False)

        def matches_near(phrase: Column, position: Column) -> Column:
            return F.exists(
                F.sequence(position - self.slack, position + self.slack),
                lambda i: matches_at(phrase, i),
            )

        def is_verified(candidate: Column) -> Column:
            start = candidate["start"]
            phrases = templates[candidate["template"]]["key_phrases"]
            all_within_slack = F.forall(
                phrases,
                lambda phrase: matches_near(phrase["words"], start + phrase["offset"]),
            )
            return (
                matches_at(phrases[0]["words"], start + phrases[0]["offset"])
                & all_within_slack
            )

        def build_match(candidate: Column) -> Column:
            template = templates[candidate["template"]]

            def score_word(word: Column, offset: Column) -> Column:
                return (
                    matches_near(F.array(word), candidate["start"] + offset).cast("int")
                    * template["weights"][offset]
                )

            return F.struct(
                candidate["template"].alias("template"),
                template["label"].alias("label"),
                (candidate["start"] + template["key_phrases"][0]["offset"])
                .cast("long")
                .alias("word"),
                (
                    _array_sum(F.transform(template["words"], score_word))
                    / _array_sum(template["weights"])
                ).alias("score"),
            )

        return F.transform(F.filter(self._candidates(words), is_verified), build_match)

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the text's ``n_words`` and ``matches``. Null or empty text has no matches.

        Each match holds the ``template`` index, its ``label``, the zero-based ``word`` position of the first key
        phrase, and a ``score``: the fraction of the template's IDF weight that matched. Notices may overlap, and
        each occurrence of each template produces one match.
        """
        return bind_once(
            tokenize_column(text),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                self._matches(words).alias("matches"),
            ),
        )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def scan_licences(
    docs_df: DataFrame,
    index: LicenceIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the ``n_words`` and ``matches`` from :meth:`LicenceIndex.scan`.

    If ``index`` is omitted, one is fitted on ``docs_df`` with the default templates. Rows are scanned independently,
    regardless of their ids or duplicates. Other input columns are not read.
    """
    index = index or LicenceIndex.fit(docs_df, text_column=text_column)
    return docs_df.select(id_column, F.inline(F.array(index.scan(text_column))))
