"""Detect licenses using the Dice coefficient over word bigrams, in a single projection.

Two exact bounds prune almost all comparisons. A passage of ``a`` bigrams can reach a threshold
``t`` against a template of ``b`` bigrams only if ``2 * min(a, b) >= t * (a + b)``. It must also
share at least ``t * b / (2 - t)`` of the template's bigrams, so it must overlap any subset that
omits fewer than that. One regex search for each template's longest bigrams therefore determines
which texts need to be tokenized.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.llm.frames import text_or_empty, with_fields
from lossloom.llm.license_templates import Template, standard_templates

MAX_TEMPLATE_BYTES = 16 << 20
_SEPARATORS = "[^a-z0-9]+"
# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*\n", r"\n", r"[.!?]\s")
_EPSILON = 1e-9


def _template_bigrams(text: str) -> set[tuple[str, str]]:
    normalized = re.sub(_SEPARATORS, " ", text.lower().replace("licence", "license"))
    return set(pairwise(normalized.split()))


def _normalize_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _tokenize(folded: Column) -> Column:
    return F.array_remove(F.split(folded, _SEPARATORS), "")


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    pairs = F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))
    return F.array_distinct(pairs)


def _prefilter_patterns(bigrams: set[tuple[str, str]], threshold: float) -> list[str]:
    """Return bigram regexes, at least one of which occurs in any passage matching the template."""
    min_overlap = max(
        1, math.ceil(threshold * len(bigrams) / (2 - threshold) - _EPSILON)
    )
    patterns = sorted(map(f"{_SEPARATORS}+".join, bigrams))
    return sorted(patterns, key=len)[min_overlap - 1 :]


def _combine_patterns(patterns: Iterable[str]) -> str:
    """Combine patterns into one regex anchored at word starts, grouped by first letter to fail fast."""
    by_letter = groupby(sorted(set(patterns)), key=lambda pattern: pattern[0])
    branches = (
        f"{letter}(?:{'|'.join(pattern[1:] for pattern in group)})"
        for letter, group in by_letter
    )
    return f"(?<![a-z0-9])(?:{'|'.join(branches)})"


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _best_match(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return the match with the highest Dice coefficient (negated so it sorts first), or null."""

    def dice(overlap: Column, template: Column) -> Column:
        return 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            dice(F.least(F.size(bigrams), F.size(template["bigrams"])), template)
            >= threshold
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        negated_score = -dice(overlap, template)
        return F.struct(
            negated_score.alias("negated"), template["license"].alias("license")
        )

    matches = F.transform(F.filter(templates, passes_size_filter), score_template)
    return F.array_min(F.filter(matches, lambda match: -match["negated"] >= threshold))


def _summarize_matches(matches: Column) -> Column:
    best = F.array_min(matches)
    return F.struct(
        best["license"].alias("license"),
        (-best["negated"]).alias("dice"),
        F.array_sort(F.array_distinct(matches["license"])).alias("licenses"),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.8,
    *,
    text: str = "text",
) -> DataFrame:
    """Add the best matching ``license``, its ``dice`` coefficient and all ``licenses`` found.

    The full text and each paragraph, line and sentence are compared with the templates, so a notice
    is detected anywhere in the text. Matching ignores case, punctuation and non-ASCII characters,
    and treats "licence" as "license". Each passage is assigned its best template at or above
    ``threshold``; ties go to the license that sorts first.

    Unmatched text, including null or empty text, yields null, null and an empty list. Rows are
    evaluated independently, so ids and duplicate rows do not affect the result. Templates with
    fewer than two words match nothing. Templates are embedded in the query plan and limited to
    ``MAX_TEMPLATE_BYTES`` of text in total.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise InputError("The Dice threshold must be above 0 and at most 1")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise InputError(
            f"The templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in parts"
        )
    license_bigrams = [
        (template.license, _template_bigrams(template.text)) for template in templates
    ]
    templates_col = _typed_literal(
        [
            {"license": license_id, "bigrams": sorted(map(" ".join, bigrams))}
            for license_id, bigrams in license_bigrams
            if bigrams
        ],
        "array<struct<license: string, bigrams: array<string>>>",
    )
    prefilter_regex = _combine_patterns(
        pattern
        for _, bigrams in license_bigrams
        for pattern in _prefilter_patterns(bigrams, threshold)
    )

    def find_matches(folded: Column) -> Column:
        passages = F.concat(
            F.array(folded),
            *(F.split(folded, delimiter) for delimiter in _PASSAGE_DELIMITERS),
        )
        candidates = F.when(
            folded.rlike(prefilter_regex), F.array_distinct(passages)
        ).otherwise(F.array())
        candidate_tokens = F.transform(
            F.filter(candidates, lambda passage: passage.rlike(prefilter_regex)),
            _tokenize,
        )
        candidate_bigrams = F.transform(candidate_tokens, _bigrams)
        return F.array_compact(
            F.transform(
                candidate_bigrams,
                lambda bigrams: _best_match(bigrams, templates_col, threshold),
            )
        )

    return with_fields(
        documents,
        _evaluate_once(
            _evaluate_once(_normalize_text(text_or_empty(text)), find_matches),
            _summarize_matches,
        ),
    )
