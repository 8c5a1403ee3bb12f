"""Sentence-based licence detection using only built-in DataFrame functions, with no shuffle.

Each text is split into sentences, which are normalised and looked up in the catalogue. The
resulting sequence of sentence names is matched against order-sensitive rules, so a passing mention
of a licence, or its sentences in the wrong order, does not match.

A line break can either end a sentence (e.g. after a heading) or just wrap it. Each text is
therefore segmented both ways, and a rule may match either segmentation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from mailtide.functions.columns import typed_literal
from mailtide.llm.licence_catalogue import (
    CATEGORIES,
    DEFAULT_CATALOGUE,
    LicenceCatalogue,
    LicenceRule,
)
from mailtide.llm.rows import bind_once, expand_struct

UNKNOWN_SENTENCE = "?"
SENTENCE_END_PATTERN = r"""[.!?](?<!\bv\.)["')\]]*(?:\s|$)|:(?<=conditions:|met:)"""
LINE_END = r"[\r\n]"
# Matches a line with no alphanumeric characters, or a copyright line.
PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n|(?:copyright|©)[ (c)©]*+\d{4}[^\n.]*"
SPDX_TAG = "spdx-license-identifier:"
# Matches an operator between identifiers in an SPDX expression.
SPDX_OPERATOR_PATTERN = rf" (?:or|and|with) (?<={SPDX_TAG}[\w ().+-]{{1,200}})"

# Applied in order to lowercased sentences: in Spark for input texts, in Python for the catalogue.
NORMALISATION_RULES = (
    (r"[^\p{L}\p{N}]+", " "),
    (r"^ ?(?:\d{1,2} )?", ""),
    (r"\blicenc", "licens"),
    (r"^this (?:library|file|software|code)\b", "this program"),
    (r"^neither the name of .{1,100} nor the names\b", "neither name"),
    (r"^this program is provided by .{1,100} as is\b", "provided as is"),
    (
        r"^(?:(?:\S+ ){1,4}(?:is|are) )?(?:licensed|released|distributed|published|"
        r"(?:made )?available) under (?:the terms of )?|^spdx license identifier ",
        "under ",
    ),
    (r"v ?(?=\d)", " "),
    (r"\b(?:the|an?|license|version|international|only|or later)\b|(?<=\d) 0\b| ", ""),
)
SCAN_RESULT_SCHEMA = "struct<licences:array<string>,licence_category:string,licence_sentences:array<string>>"


def scan_licences(
    docs: DataFrame, catalogue: LicenceCatalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Detect licences and add ``licences``, ``licence_category`` and ``licence_sentences`` columns.

    Both arrays are sorted and deduplicated; ``licence_sentences`` holds the sentence names of the
    matched rules. ``licence_category`` is the most restrictive category matched, except that "All
    rights reserved" only sets it when it is the sole match, as many open licences start with it.
    Every licence in an SPDX expression is reported, including ``OR`` alternatives. Null or empty
    texts, and texts with no licence, get empty arrays and a null category.
    """
    sentence_lookup = typed_literal(
        _build_sentence_lookup(catalogue), "map<string,string>"
    )
    empty_result = typed_literal(
        {"licences": [], "licence_sentences": []}, SCAN_RESULT_SCHEMA
    )

    def scan_text(text: Column) -> Column:
        delimiters = (LINE_END, PARAGRAPH_END_PATTERN)
        segmentations = array(
            *(
                split(text, f"{SENTENCE_END_PATTERN}|{delimiter}")
                for delimiter in delimiters
            )
        )
        sequences = transform(
            segmentations,
            lambda sentences: _to_name_sequence(sentences, sentence_lookup),
        )
        matched_rules = bind_once(
            array_join(sequences, "\n"), lambda joined: _match_rules(joined, catalogue)
        )
        has_keyword = reduce(or_, map(text.contains, catalogue.cues or [""]))
        return when(
            has_keyword, bind_once(matched_rules, _summarise_matches)
        ).otherwise(empty_result)

    return expand_struct(
        docs, bind_once(bind_once(lower("text"), _split_spdx_expressions), scan_text)
    )


def _split_spdx_expressions(text: Column) -> Column:
    split_text = regexp_replace(text, SPDX_OPERATOR_PATTERN, f"\n{SPDX_TAG} ")
    return when(text.contains(SPDX_TAG), split_text).otherwise(text)


def _build_sentence_lookup(catalogue: LicenceCatalogue) -> dict[str, str]:
    lookup: dict[str, str] = {}
    for name, wordings in catalogue.sentences.items():
        for wording in wordings:
            key = reduce(
                lambda text, rewrite: regex.sub(*rewrite, text),
                NORMALISATION_RULES,
                wording.lower(),
            )
            if lookup.setdefault(key, name) != name:
                raise ValueError(
                    f"The sentences {lookup[key]} and {name} can't be told apart"
                )
    return lookup


def _to_name_sequence(sentences: Column, sentence_lookup: Column) -> Column:
    """Map sentences to a space-delimited string of names, ignoring bullets, numbering and blank lines."""

    def normalise(sentence: Column) -> Column:
        return reduce(
            lambda text, rewrite: regexp_replace(text, *rewrite),
            NORMALISATION_RULES,
            sentence,
        )

    keys = array_remove(transform(sentences, normalise), "")
    non_numeric_keys = F.filter(keys, lambda key: key.rlike(r"\D"))
    sentence_names = transform(
        non_numeric_keys, lambda key: try_element_at(sentence_lookup, key)
    )
    return concat(lit(" "), array_join(sentence_names, " ", UNKNOWN_SENTENCE), lit(" "))


def _rule_to_regex(rule: LicenceRule) -> str:
    gap_pattern = rf" (?:\S+ ){{0,{rule.gap}}}"
    return " " + gap_pattern.join(rf"\Q{name}\E" for name in rule.sentences) + " "


def _match_rules(sequences: Column, catalogue: LicenceCatalogue) -> Column:
    """Return the catalogue rules that match the sentence name sequences."""
    rules = typed_literal(
        [
            {
                "licence": rule.licence,
                "rank": CATEGORIES.index(rule.category),
                "sentences": list(rule.sentences),
            }
            for rule in catalogue.rules
        ],
        "array<struct<licence:string,rank:int,sentences:array<string>>>",
    )
    match_flags = array(
        *(sequences.rlike(_rule_to_regex(rule)) for rule in catalogue.rules)
    )
    matched_rules = array_compact(
        zip_with(rules, match_flags, lambda rule, is_match: when(is_match, rule))
    )
    has_known_sentence = sequences.rlike(rf"[^\s{UNKNOWN_SENTENCE}]")
    return when(has_known_sentence, matched_rules).otherwise(F.slice(rules, 1, 0))


def _summarise_matches(rules: Column) -> Column:
    non_proprietary_ranks = array_remove(rules["rank"], CATEGORIES.index("proprietary"))
    strictest_rank = coalesce(
        array_max(non_proprietary_ranks), array_max(rules["rank"])
    )
    return struct(
        sort_array(array_distinct(rules["licence"])),
        get(typed_literal(CATEGORIES, "array<string>"), strictest_rank),
        sort_array(array_distinct(flatten(rules["sentences"]))),
    ).cast(SCAN_RESULT_SCHEMA)
