"""Naive Python reference implementations of the corpus operators, for small datasets."""

import hashlib
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import xxhash


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def sliding_windows(sequence: list | bytes, length: int) -> list:
    hashable_seq = tuple(sequence) if isinstance(sequence, list) else sequence
    return [
        hashable_seq[start : start + length]
        for start in range(len(hashable_seq) - length + 1)
    ]


def connected_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    component_ids, (src, dst) = np.array(ids, np.int64), np.nonzero(adjacency)
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return component_ids.tolist()


def benchmark_overlap(docs: list[dict], items: list[dict], window: int) -> list[dict]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ngram_index = {}
    for item in items:
        if words := tokenize(item["text"]):
            for ngram in sliding_windows(words, min(window, len(words))):
                ngram_index.setdefault(ngram, set()).add(item["item_id"])
    rows = []
    for doc in docs:
        words = tokenize(doc["text"])
        hits = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        result = {
            "n_words": len(words),
            "n_hit": len(hits),
            "spans": positions_to_spans(hits),
            "item_ids": sorted(item_ids),
        }
        rows.append({"doc_id": doc["doc_id"], **result})
    return rows


def remove_duplicate_passages(docs: list[dict], window: int) -> list[dict]:
    rows, first_doc_ids = [], {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        words = split_words(doc["text"])
        duplicate_mask = [
            first_doc_ids.setdefault(ngram, doc["doc_id"]) < doc["doc_id"]
            for ngram in sliding_windows(words, window)
        ]
        removed = {
            start + offset
            for start, is_duplicate in enumerate(duplicate_mask)
            if is_duplicate
            for offset in range(window)
        }
        deduped = " ".join(word for pos, word in enumerate(words) if pos not in removed)
        result = {
            "n_words": len(words),
            "n_removed": len(removed),
            "spans": positions_to_spans(removed),
            "text": deduped,
        }
        rows.append({"doc_id": doc["doc_id"], **result})
    return rows


def remove_duplicate_byte_spans(docs: list[dict], length: int) -> list[dict]:
    contents = [(doc["text"] or "").encode() for doc in docs]
    ngram_counts = Counter(
        ngram for content in contents for ngram in sliding_windows(content, length)
    )
    rows = []
    for doc, content in zip(docs, contents):
        duplicate_mask = np.zeros(len(content), bool)
        for start, ngram in enumerate(sliding_windows(content, length)):
            if ngram_counts[ngram] > 1:
                duplicate_mask[start : start + length] = True
        deduped = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        removed = set(np.flatnonzero(duplicate_mask).tolist())
        result = {
            "n_bytes": len(content),
            "n_removed": len(removed),
            "spans": positions_to_spans(removed),
            "kept": deduped,
        }
        rows.append({"doc_id": doc["doc_id"], **result})
    return rows


def compute_simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(lower_ascii(text))
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash_groups(docs: list[dict]) -> list[dict]:
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = np.array([compute_simhash(doc["text"]) for doc in docs], np.uint64)
    components = connected_components(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component,
        }
        for doc_id, fingerprint, component in zip(
            ids, fingerprints.tolist(), components
        )
    ]


def embedding_groups(rows: list[dict], threshold: float = 0.98) -> list[dict]:
    adjacency = np.zeros((len(rows), len(rows)), bool)
    groups = {}
    for row_index, row in enumerate(rows):
        vector = np.array(row["embedding"] or [], float)
        if row["label"] is not None and np.isfinite(vector).all() and vector.any():
            groups.setdefault((row["label"], len(vector)), {})[row_index] = (
                vector / np.linalg.norm(vector)
            )
    for members in groups.values():
        unit_vectors = np.array(list(members.values()))
        adjacency[np.ix_(list(members), list(members))] = (
            unit_vectors @ unit_vectors.T >= threshold
        )
    np.fill_diagonal(adjacency, False)
    ids = [row["vec_id"] for row in rows]
    return [
        {"vec_id": vec_id, "n_links": n_links, "component_id": component}
        for vec_id, n_links, component in zip(
            ids, adjacency.sum(axis=1).tolist(), connected_components(ids, adjacency)
        )
    ]


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(match: str) -> bool:
        digit_sums = (
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(extract_digits(match)))
        )
        return 12 <= len(extract_digits(match)) <= 19 and sum(digit_sums) % 10 == 0

    pii_rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def allocate_source_targets(
    sizes: dict, weights: dict, volume_ratio: Fraction, max_epochs: int
) -> dict:
    """Allocate targets by weight, capping sources at ``max_epochs`` and redistributing until none exceeds its cap."""
    fixed_targets = {source: 0 for source in sizes if not weights[source]}
    while uncapped := sizes.keys() - fixed_targets.keys():
        scale = (
            volume_ratio * sum(sizes.values()) - sum(fixed_targets.values())
        ) / sum(weights[source] for source in uncapped)
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return fixed_targets | {
                source: scale * weights[source] for source in uncapped
            }
        fixed_targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return fixed_targets
