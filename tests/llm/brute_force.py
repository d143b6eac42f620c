"""Brute-force reference implementations of the operators in plain Python. Rows are (id, text) pairs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def shingles(words: list[str], width: int) -> set[tuple]:
    return set(windows(tuple(words), min(width, len(words)))) if words else set()


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def contamination(
    rows: list[tuple], benchmark_items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return each row's id, word count, contaminated word count, matched item ids and character spans."""
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in shingles(word_pattern.findall(lower_ascii(text)), width):
            ngram_index[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        word_matches = list(word_pattern.finditer(lower_ascii(text)))
        hit_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(
                windows(tuple(match[0] for match in word_matches), size)
            ):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        spans = [
            (word_matches[start].start(), word_matches[end - 1].end())
            for start, end in positions_to_spans(hit_positions)
        ]
        results.append(
            (
                doc_id,
                len(word_matches),
                len(hit_positions),
                sorted(item_ids - {None}),
                spans,
            )
        )
    return results


def find_near_duplicates(
    rows: list[tuple], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster rows by Jaccard similarity and return each row's id, shingle count and its cluster's smallest id."""
    shingle_sets = [shingles(split_words(lower_ascii(text)), width) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = (
            len(shingle_sets[i] & shingle_sets[j])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    min_ids = [
        min({rows[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def repeated_words(rows: list[tuple], width: int = 13) -> list[tuple]:
    """Return each row's id, word count, removed word count, removed spans and remaining text."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(windows(tuple(split_words(text)), width), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = enumerate(windows(tuple(words), width)) if doc_id is not None else []
        removed = {
            start + offset
            for start, ngram in ngrams
            if first_doc_ids[ngram] < doc_id
            for offset in range(width)
        }
        remaining = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append(
            (doc_id, len(words), len(removed), positions_to_spans(removed), remaining)
        )
    return results


def repeated_bytes(rows: list[tuple], width: int = 200) -> list[tuple]:
    """Return each row's id, byte count, removed byte count, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for text in texts for window in windows(text, width))
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed = set()
        for start, window in enumerate(windows(text, width)):
            if counts[window] > 1:
                removed.update(range(start, start + width))
        remaining = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        results.append(
            (doc_id, len(text), len(removed), positions_to_spans(removed), remaining)
        )
    return results
