"""License detection by sentence matching, using only built-in functions and no shuffle.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010). Text is split into sentences, and each is normalized and mapped to the
ID of the license sentence it matches. Rules are then applied in order to the ID sequence, and each
rule consumes the sentences it matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.license_catalog import (
    KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

# Placeholder ID for sentences that are not in the catalog.
OTHER = "other"

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+[#*/;>!-]++"
# Lines treated as standalone sentences even without a trailing period.
_NOTICE_LINE_PATTERN = (
    r"(?im)^[ \t]*+((?:copyright (?:\(c\)|©|\d)|©|spdx-license-identifier).*+)"
)
# Notices are often wrapped, so a single newline is not a boundary. Nor is the period in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)[\"')]?\s|\n[ \t\r]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Scan the full ``text`` for license notices and add these columns:

    ``license_sentences``  IDs of the matched license sentences, in text order.
    ``licenses``           Licenses whose rules match, in rule order.
    ``license_terms``      Their most restrictive category; ``unknown`` if license sentences are
                           found but no rule matches, and ``none`` if none are found.

    ``sentence_patterns`` maps IDs to regexes that are searched for in normalized sentences; the
    first match is used. Every license sentence must match the prefilter regex ``cues``.

    Null or empty text yields empty arrays and the category ``none``. Rows are scanned
    independently, so duplicates get the same result and nulls in other columns have no effect.
    Existing columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """
    text = F.col("text")

    def classify_sentence(sentence: Column) -> Column:
        sentence_id = _let(
            _normalize(sentence),
            lambda normalized: _first_match(normalized, sentence_patterns),
        )
        return F.when(sentence.rlike(cues), sentence_id).when(
            sentence.rlike(r"\p{L}{2}"), OTHER
        )

    sentence_ids = F.transform(_split_sentences(text), classify_sentence)
    sequence = F.when(text.rlike(cues), sentence_ids).otherwise(
        F.array().cast("array<string>")
    )
    # Store the intermediate struct in an output column to avoid column name collisions.
    scanned_df = docs.withColumn(
        "licenses", _let(sequence, lambda ids: _apply_license_rules(ids, rules))
    )
    output_columns = ("licenses", "license_terms", "license_sentences")
    return scanned_df.withColumns(
        {name: F.col("licenses")[name] for name in output_columns}
    )


def _let(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _split_sentences(text: Column) -> Column:
    uncommented = F.regexp_replace(text, _COMMENT_PREFIX_PATTERN, "")
    return F.split(
        F.regexp_replace(uncommented, _NOTICE_LINE_PATTERN, "\n\n$1\n\n"),
        _SENTENCE_END_PATTERN,
    )


def _normalize(sentence: Column) -> Column:
    """Lowercase, collapse non-alphanumeric runs to single spaces, and standardize spelling."""
    lowercased = F.replace(F.lower(sentence), F.lit("©"), F.lit(" copyright "))
    cleaned = F.trim(F.regexp_replace(lowercased, r"[^\p{L}\p{N}]+", " "))
    return reduce(
        lambda text, replacement: F.regexp_replace(text, *replacement),
        SPELLING_REPLACEMENTS.items(),
        cleaned,
    )


def _first_match(normalized: Column, sentence_patterns: Mapping[str, str]) -> Column:
    matches = (
        F.when(normalized.rlike(rf"\b(?:{pattern})\b"), name)
        for name, pattern in sentence_patterns.items()
    )
    return F.coalesce(*matches, F.lit(OTHER))


def _apply_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the sentence IDs, serialized as ``<one><two>``."""

    def make_state(
        remaining: Column, licenses: Column, max_strictness: Column
    ) -> Column:
        return F.struct(
            remaining.alias("rest"),
            licenses.alias("names"),
            max_strictness.alias("strictest"),
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        matched_state = make_state(
            F.regexp_replace(acc["rest"], rule["pattern"], F.lit(f"<{OTHER}>")),
            F.array_union(acc["names"], F.array(rule["name"])),
            F.greatest(acc["strictest"], rule["strictness"]),
        )
        return F.when(F.rlike(acc["rest"], rule["pattern"]), matched_state).otherwise(
            acc
        )

    def build_result(state: Column) -> Column:
        category = F.lit(list(LICENSE_CATEGORIES))[state["strictest"]].alias(
            "license_terms"
        )
        return F.struct(
            state["names"].alias("licenses"),
            category,
            known_ids.alias("license_sentences"),
        )

    rule_structs = F.arrays_zip(
        F.lit([rule.name for rule in rules]).cast("array<string>").alias("name"),
        F.lit([rule.pattern for rule in rules]).cast("array<string>").alias("pattern"),
        F.lit([LICENSE_CATEGORIES.index(rule.terms) for rule in rules])
        .cast("array<int>")
        .alias("strictness"),
    )
    known_ids = F.filter(sentence_ids, lambda sentence_id: sentence_id != OTHER)
    serialized_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    empty_array = F.array().cast("array<string>")
    initial_state = make_state(
        serialized_ids, empty_array, F.lit(LICENSE_CATEGORIES.index("unknown"))
    )
    no_license_state = make_state(
        serialized_ids, empty_array, F.lit(LICENSE_CATEGORIES.index("none"))
    )
    final_state = F.when(
        F.size(known_ids) > 0, F.aggregate(rule_structs, initial_state, apply_rule)
    ).otherwise(no_license_state)
    return _let(final_state, build_result)
