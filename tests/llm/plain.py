"""Naive pure-Python reference implementations that compute each operator's expected output."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def near_duplicate_groups(texts: dict[int, str | None]) -> set[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = words((text or "").translate(_LOWER))
        shingles[doc_id] = (
            set(windows(tokens, min(5, len(tokens)))) if tokens else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if find_root(a) != find_root(b) and 100 * len(
            shingles[a] & shingles[b]
        ) >= 75 * len(shingles[a] | shingles[b]):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    return {
        (doc_id, len(shingles[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in texts
    }


def greedy_tiles(item: list, text: list, min_match: int) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        pairs = [*zip(item[i:], text[j:], strict=False), (None, None)]
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        neg_length, i, j = min(
            (
                (-match_length(i, j), i, j)
                for i in range(len(item))
                for j in range(len(text))
            ),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


def without_repeats(texts: dict[int, str | None], width: int = 13) -> set[tuple]:
    seen, rows = set(), set()
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        starts = [
            start
            for start, window in enumerate(windows(tokens, width))
            if window in seen
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        rows.add(
            (
                doc_id,
                len(tokens),
                len(removed),
                " ".join(word for i, word in enumerate(tokens) if i not in removed),
            )
        )
        seen.update(windows(tokens, width))
    return rows


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    def has_valid_octets(value: str) -> bool:
        return all(float(octet) <= 255 for octet in value.split("."))

    patterns = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", has_valid_octets),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *m.span())
        for kind, regex, is_valid in patterns
        for m in re.finditer(regex, text or "")
        if is_valid(m[0])
    ]


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = host.translate(_LOWER), re.split("[?#]", after_scheme[len(host) :])[0]
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def top_k(
    queries: dict[int, list[int]], candidates: dict[int, list[int]], k: int
) -> set[tuple]:
    rows = set()
    for query_id, query in queries.items():
        others = (
            (vec_id, vector)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, v, strict=False)), vec_id)
            for vec_id, v in others
        )
        rows |= {
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        }
    return rows
