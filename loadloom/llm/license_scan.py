"""Detect licenses by matching sequences of known sentences.

The method follows German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010). It runs as a single per-row expression and needs no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from loadloom.llm.expressions import bind_once, text_or_empty, with_struct_fields
from loadloom.llm.license_catalogue import (
    FALLBACK_RULE,
    LEGAL_KEYWORDS_PATTERN,
    LICENSES,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"

# Matches terminal punctuation (except in "v. 2"), a colon that starts a list, or a blank or comment-marker-only line.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)[\"')]?\s|:(?:(?<=conditions:|met:)|[ \t\r]*+\n)|\n[ \t\r*#/;%-]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Scan each document's full text and add license detection columns.

    ``sentence_ids`` lists the legal sentences in order, with ``unknown`` for those that match no pattern.
    ``n_unknown`` counts those sentences, and a rule never matches across one. ``licenses`` lists the distinct
    detected licenses in text order. ``terms`` is their most restrictive category. If no license is detected, it
    is ``unknown`` when the text has legal sentences and ``none`` otherwise, including for NULL or empty text.
    Rows are processed independently, so ids, duplicate rows and other columns do not affect the result.
    """
    return with_struct_fields(
        docs,
        bind_once(
            _sentence_ids(text_or_empty(), sentence_patterns),
            lambda ids: _summarize_licenses(ids, rules),
        ),
    )


def _sentence_ids(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Return the ids of the legal sentences in ``text``, in order.

    A known sentence may span multiple lines, and may start or end at a line break without punctuation.
    """
    known_replacements = [
        (f"(?m)^(?:{_to_regex(pattern)})$", f"<{sentence_id}>")
        for sentence_id, pattern in sentence_patterns.items()
    ]
    unknown_replacement = (
        f"(?m)^(?!<)(?=.*?(?:{LEGAL_KEYWORDS_PATTERN})).*$",
        f"<{UNKNOWN}>",
    )

    def extract_ids(sentence: Column) -> Column:
        return regexp_extract_all(
            _apply_replacements(
                _normalize_sentence(sentence),
                [*known_replacements, unknown_replacement],
            ),
            lit("<([^>]+)>"),
        )

    legal_sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(f"(?i){LEGAL_KEYWORDS_PATTERN}"),
    )
    return flatten(transform(legal_sentences, extract_ids))


def _to_regex(pattern: str) -> str:
    return pattern.replace("...", "[^<>]{1,200}?").replace(" ", r"\s")


def _normalize_sentence(sentence: Column) -> Column:
    replacements = [
        ("licenc", "licens"),
        ("©", " copyright "),
        (r"[^\p{L}\p{N}\n]+", " "),
        (r" ?\n[ \n]*", "\n"),
    ]
    return trim(_apply_replacements(lower(sentence), replacements))


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def _match_licenses(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the distinct licenses found by applying each rule, in order, to the concatenated sentence ids."""

    def rule_to_regex(rule: LicenseRule) -> str:
        parsed_tokens = (token.partition("?") for token in rule.sentences.split())
        return "".join(
            f"(?:<{re.escape(sentence_id)}>){quantifier}"
            for sentence_id, quantifier, _ in parsed_tokens
        )

    joined_ids = concat(lit("<"), array_join(ids, "><"), lit(">"))
    matched = _apply_replacements(
        joined_ids, [(rule_to_regex(rule), f"[{rule.license}]") for rule in rules]
    )
    return array_distinct(regexp_extract_all(matched, lit(r"\[([^\]]+)\]")))


def _summarize_licenses(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    def apply_fallback(licenses: Column) -> Column:
        return when(size(licenses) > 0, licenses).otherwise(
            _match_licenses(ids, [FALLBACK_RULE])
        )

    def build_summary(licenses: Column) -> Column:
        terms = when(size(ids) == 0, "none")
        for category in reversed(LICENSE_CATEGORIES):
            license_names = [
                name for name, entry in LICENSES.items() if entry.terms == category
            ]
            terms = terms.when(arrays_overlap(licenses, lit(license_names)), category)
        return struct(
            licenses.alias("licenses"),
            terms.otherwise(UNKNOWN).alias("terms"),
            ids.alias("sentence_ids"),
            size(F.filter(ids, lambda sentence_id: sentence_id == UNKNOWN))
            .cast("long")
            .alias("n_unknown"),
        )

    matched_licenses = when(size(ids) == 0, ids).otherwise(
        bind_once(_match_licenses(ids, rules), apply_fallback)
    )
    return bind_once(matched_licenses, build_summary)
