"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def ngrams(words: Sequence[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def contamination(
    texts: Sequence, items: Sequence[tuple], window: int = 13
) -> list[tuple]:
    """Return (word count, matched word count, item ids, contaminated flag) for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for ngram in ngrams(words, min(window, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(plain_words, texts):
        hits, item_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                len(hits),
                sorted(item_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def classify_url(
    url: str | None, rules: Sequence[tuple], default: str = "allow"
) -> tuple:
    """Return the URL's host, path, most specific matching rule and verdict."""
    host_and_path = re.split("[?#]", url.partition("://")[2])[0] if url else ""
    host, slash, tail = host_and_path.partition("/")
    host, path = lowercase_ascii(host), slash + tail
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def licenses(
    text: str | None, templates: Sequence[tuple], threshold: float = 0.8
) -> tuple:
    """Return the best-matching license, its Dice coefficient and all detected licenses."""

    def extract_bigrams(passage: str) -> set:
        return set(
            pairwise(
                re.findall("[a-z0-9]+", passage.lower().replace("licence", "license"))
            )
        )

    text, references, matches = (
        text or "",
        [(name, extract_bigrams(body)) for name, body in templates],
        [],
    )
    separators = r"\n[ \t\r]*\n", r"\n", r"[.!?][ \t-\r]"
    for bigrams in map(
        extract_bigrams,
        [text, *(part for sep in separators for part in re.split(sep, text))],
    ):
        scores = [
            (-2 * len(bigrams & ref) / (len(bigrams) + len(ref)), name)
            for name, ref in references
            if ref
        ]
        matches += [best for best in sorted(scores)[:1] if -best[0] >= threshold]
    negated_score, best = min(matches, default=(None, None))
    return best, negated_score and -negated_score, sorted({name for _, name in matches})


def find_jaccard_components(
    rows: Sequence[tuple], similarity: str = "0.8", shingle_size: int = 5
) -> list[tuple]:
    """Return (id, distinct shingle count, component id, degree) for each row."""
    tokenized_texts = [spaced_words(lowercase_ascii(text)) for _, text in rows]
    shingle_sets = [
        set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    components = [{row} for row in range(len(rows))]
    degrees = Counter()
    threshold = Fraction(similarity)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            degrees.update([i, j])
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    component_ids = [
        min({rows[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (rows[row][0], len(shingle_sets[row]), component_ids[row], degrees[row])
        for row in range(len(rows))
    ]


def remove_repeated_substrings(texts: Sequence, window: int = 35) -> list[tuple]:
    """Return (word count, removed word count, remaining text) for each text."""
    counts = Counter(
        ngram for text in texts for ngram in ngrams(spaced_words(text), window)
    )
    results = []
    for words in map(spaced_words, texts):
        starts = (
            start
            for start, ngram in enumerate(ngrams(words, window))
            if counts[ngram] > 1
        )
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        remaining_words = (
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((len(words), len(removed), " ".join(remaining_words)))
    return results


def remove_common_lines(texts: Sequence, min_documents: int = 10) -> list[tuple]:
    """Return (line count, dropped line count, remaining text) for each text."""

    def normalize(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freqs = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    filtered_lines = [
        [line for line in lines if doc_freqs[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (len(lines), len(lines) - len(remaining), text and "\n".join(remaining))
        for text, lines, remaining in zip(texts, doc_lines, filtered_lines)
    ]


def neighbours(
    vectors: dict[int, Sequence[float]], query_ids: Sequence[int], k: int = 5
) -> list[tuple]:
    """Return (query id, rank, neighbour id, cosine similarity) for each query's top k matches."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix * matrix).sum(1))
    results = []
    for query_id in query_ids:
        is_query = ids == query_id
        cosines = (matrix * matrix[is_query]).sum(1) / (norms * norms[is_query])
        top_k = [
            row for row in np.lexsort((ids, -cosines))[: k + 1] if not is_query[row]
        ][:k]
        results += [
            (query_id, rank, ids[row], cosines[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return results
