"""Naive pure-Python reference implementations of the operators. Corpora are mappings of document ID to text."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    tokens = words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_near_duplicate_groups(docs, width, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) per document, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    min_similarity = Fraction(str(threshold))
    components = {doc_id: {doc_id} for doc_id in docs}
    link_counts = Counter()
    for a, b in combinations(docs, 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in docs
    ]


def without_repeated_windows(docs, window_size):
    """Remove previously seen word n-grams, yielding (doc_id, n_words, n_removed, remaining text) in ID order."""
    seen = set()
    for doc_id in sorted(docs):
        tokens, removed_positions = words(docs[doc_id]), set()
        for start in range(len(tokens) - window_size + 1):
            if (ngram := tuple(tokens[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, len(tokens), len(removed_positions), " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )


def remove_long_repeats(docs, min_bytes):
    """Remove every occurrence of repeated byte spans, yielding (doc_id, n_bytes, n_removed, n_spans, remaining bytes)."""
    encoded_docs = {doc_id: (text or "").encode() for doc_id, text in docs.items()}
    counts = Counter(
        hash(data[i : i + min_bytes])
        for data in encoded_docs.values()
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded_docs.items():
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if counts[hash(data[i : i + min_bytes])] > 1:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), remaining


def base_quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pattern_spans(text):
    """Return (kind, start, end) for each valid PII match, using conventional regexes."""

    def extract_digits(match):
        return [int(char) for char in re.findall("[0-9]", match)]

    def luhn_checksum(digits):
        return (
            sum(
                digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
                for i, digit in enumerate(digits[::-1])
            )
            % 10
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and not luhn_checksum(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def min_shard_capacity(sizes, n_shards):
    """Return the minimum capacity that fits ``sizes`` into ``n_shards`` contiguous shards, by dynamic programming."""
    prefix_sums = [sum(sizes[:count]) for count in range(len(sizes) + 1)]
    min_capacities = prefix_sums
    for _ in range(n_shards - 1):
        min_capacities = [
            min(
                max(min_capacities[split], end - prefix_sums[split])
                for split in range(i + 1)
            )
            for i, end in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def allocate_source_targets(sizes, weights, total, max_epochs):
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (total - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
