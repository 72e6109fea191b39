"""Brute-force reference implementations of the operators, used as test oracles."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_exact_duplicate_groups(texts: dict) -> list[tuple]:
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [
            other for other in normalized if normalized[other] == normalized[doc_id]
        ]
        for doc_id in normalized
    }
    return [
        (
            doc_id,
            min(group),
            len(group),
            doc_id == min(group),
            sha256(normalized[doc_id]),
        )
        for doc_id, group in groups.items()
    ]


def shingles(words: list, width: int) -> set[tuple]:
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def build_shingle_sets(texts: dict, width: int) -> dict[int, set]:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    return {doc_id: shingles(words[doc_id], width) for doc_id in texts}


def links(shingle_sets: dict[int, set], threshold_pct: int) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    sizes = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in overlaps
        if n
    )
    return [
        (a, b, n, union_size)
        for a, b, n, union_size in sizes
        if 100 * n >= threshold_pct * union_size
    ]


def find_connected_components(nodes, edges: list[tuple]) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_copy_groups(texts: dict, width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, width)
    component_ids = find_connected_components(
        shingle_sets, links(shingle_sets, threshold_pct)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def remove_duplicate_passages(texts: dict, min_length: int) -> list[tuple]:
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    substring_counts = Counter(
        data[start : start + min_length]
        for data in contents.values()
        for start in range(len(data) - min_length + 1)
    )
    rows = []
    for doc_id, data in contents.items():
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                deduplicated,
            )
        )
    return rows


def find_best_windows(
    texts: dict, items: dict, width: int, threshold_pct: int
) -> dict[tuple, tuple]:
    """Return the best window's word offset and similarity for each matching (document, item) pair."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    distinct_items = {tuple(tokenize(text)) for text in items.values()}
    shingle_counts = Counter(
        shingle for item in distinct_items for shingle in shingles(item, width)
    )

    def sum_weights(shingle_set: set) -> int:
        return sum(
            math.ceil(16 / (1 + math.log2(shingle_counts[shingle] or 1)))
            for shingle in shingle_set
        )

    best_windows = {}
    for item_id, item in (
        (key, tokenize(text)) for key, text in items.items() if tokenize(text)
    ):
        effective_width = min(width, len(item))
        item_shingles = shingles(item, effective_width)
        for doc_id, words in ((key, tokenize(text)) for key, text in texts.items()):
            for start in range(max(1, len(words) - len(item) + 1)):
                window = shingles(words[start : start + len(item)], effective_width)
                overlap_weight = sum_weights(window & item_shingles)
                if (
                    overlap_weight
                    and 100 * overlap_weight
                    >= threshold_pct * sum_weights(window | item_shingles)
                ):
                    similarity = overlap_weight / sum_weights(window | item_shingles)
                    if similarity > best_windows.get((doc_id, item_id), (0, 0))[1]:
                        best_windows[doc_id, item_id] = start, similarity
    return best_windows


def find_base_pii_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each email address, IP address, card number and phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
