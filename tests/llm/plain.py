"""Naive pure-Python reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations

WORD = re.compile(r"[^ \t-\r]+")


def quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def to_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(to_digits(value)[::-1])
        )
        return 13 <= len(to_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    def is_ip(value: str) -> bool:
        return all(
            len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in value.split(".")
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(to_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(" ".join(words[start : start + size]) for start in starts)


def connected_component_labels(ids, edges) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def near_duplicate_groups(texts: dict[int, str | None], size: int) -> list[tuple]:
    sets = {n: shingles(text, size) for n, text in texts.items()}

    def is_similar(a: frozenset, b: frozenset) -> bool:
        passes_length_filter = (
            a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        )
        return passes_length_filter and 9 * len(a & b) >= 4 * (len(a) + len(b))

    edges = (
        pair
        for pair in combinations(sets, 2)
        if is_similar(sets[pair[0]], sets[pair[1]])
    )
    labels = connected_component_labels(sets, edges)
    return sorted((n, len(sets[n]), labels[n], labels[n] == n) for n in sets)


def weighted_jaccard(text_a: str, text_b: str) -> float:
    def count_bigrams(words: list[str]) -> Counter:
        return Counter(zip(["", *words], [*words, ""]))

    a, b = (count_bigrams(WORD.findall(text.lower())) for text in (text_a, text_b))
    return (a & b).total() / (a | b).total()


def dice(text_a: str, text_b: str) -> float:
    def to_bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    a, b = (
        to_bigrams(re.findall(r"[^\W_]+", text.lower())) for text in (text_a, text_b)
    )
    return 2 * len(a & b) / max(len(a) + len(b), 1)
