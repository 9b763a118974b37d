"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def shingles(text: str | None, n: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(word_ngrams(words, min(n, len(words))) if words else [])


def find_jaccard_pairs(
    sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], int]:
    """Map each id pair meeting the Jaccard threshold (smaller id first) to its intersection size."""
    min_similarity = Fraction(str(threshold))
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in pairs}
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n and n >= min_similarity * (len(sets[a]) + len(sets[b]) - n)
    }


def components(ids, edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_repeated_word_positions(
    texts: dict[int, str | None], n: int
) -> dict[int, set[int]]:
    """Map each document id to the word positions covered by previously seen n-grams."""
    seen, repeated_positions = set(), defaultdict(set)
    for doc_id in sorted(texts):
        for start, ngram in enumerate(word_ngrams(split_words(texts[doc_id]), n)):
            if ngram in seen:
                repeated_positions[doc_id].update(range(start, start + n))
            seen.add(ngram)
    return repeated_positions


def text_counts(text: str | None) -> dict:
    """Compute the text statistics used by the quality rules."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def water_filling(sizes: dict, weights: dict, volume: float, max_epochs: float) -> dict:
    """Compute each source's target size, capping at `max_epochs` and redistributing the excess."""
    targets, remaining_budget = {}, volume * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        total_weight = sum(weights[source] for source in uncapped)
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
    return targets
