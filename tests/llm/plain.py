"""Brute-force reference implementations of the operators in pure Python."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

import xxhash

from tests.llm.corpora import Document


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def get_covered_positions(starts: Iterable[int], width: int) -> set[int]:
    return {start + offset for start in starts for offset in range(width)}


def spans(positions: set[int]) -> list[dict]:
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def passages(docs: Sequence[Document], width: int) -> list[dict]:
    counts = Counter(
        ngram for _, text in docs for ngram in sliding_windows(words(text), width)
    )
    results = []
    for _, text in docs:
        tokens = words(text)
        removed = get_covered_positions(
            (
                i
                for i, ngram in enumerate(sliding_windows(tokens, width))
                if counts[ngram] > 1
            ),
            width,
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        results.append(
            {
                "n_words": len(tokens),
                "n_removed": len(removed),
                "spans": spans(removed),
                "text": deduped_text,
            }
        )
    return results


def remove_later_duplicates(docs: Sequence[Document], width: int) -> list[dict]:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank: dict[bytes, float] = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - width + 1):
            min_rank.setdefault(data[start : start + width], rank)
    results = []
    for rank, data in ranked_docs:
        removed = get_covered_positions(
            (
                i
                for i in range(len(data) - width + 1)
                if min_rank[data[i : i + width]] < rank
            ),
            width,
        )
        deduped = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append(
            {
                "n_bytes": len(data),
                "n_removed": len(removed),
                "spans": spans(removed),
                "kept": deduped,
            }
        )
    return results


def remove_common_lines(
    docs: Sequence[Document],
    min_documents: int,
    min_chars: int = 1,
    keep_first: bool = False,
) -> list[dict]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(
                (math.inf if doc_id is None else doc_id, text or "")
            )
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained = []
        seen = set()
        for line in lines:
            is_common = (
                len(normalize(line)) >= min_chars
                and len(docs_by_line[normalize(line)]) >= min_documents
            )
            if not is_common or (
                keep_first
                and min(docs_by_line[normalize(line)])[0] == doc_id
                and normalize(line) not in seen
            ):
                retained.append(line)
            seen.add(normalize(line))
        results.append(
            {
                "n_lines": len(lines),
                "n_dropped": len(lines) - len(retained),
                "text": "\n".join(retained),
            }
        )
    return results


def simhash(text: str | None, width: int = 3) -> int:
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_connected_components(
    fingerprints: Sequence[int], max_distance: int
) -> list[int]:
    """Return each fingerprint's component label, linking pairs within a Hamming distance of ``max_distance``."""
    labels = list(range(len(fingerprints)))
    for i, value in enumerate(fingerprints):
        neighbor_labels = {
            labels[j]
            for j in range(i + 1)
            if (value ^ fingerprints[j]).bit_count() <= max_distance
        }
        labels = [i if label in neighbor_labels else label for label in labels]
    return labels


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def contamination(
    docs: Sequence[Document], benchmark_items: Sequence[Document], width: int = 10
) -> list[dict]:
    ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(terms(text), min(width, len(terms(text))) or 1):
            ids_by_ngram[ngram].add(item_id)
    results = []
    for _, text in docs:
        tokens, hits, matched_ids = terms(text), set(), set()
        for length in set(map(len, ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in ids_by_ngram:
                    hits, matched_ids = (
                        hits | get_covered_positions([start], length),
                        matched_ids | ids_by_ngram[ngram],
                    )
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        results.append(
            {
                "n_words": len(tokens),
                "n_hit": len(hits),
                "items": sorted_ids,
                "contaminated": bool(hits),
            }
        )
    return results


def repetition(text: str | None) -> dict:
    tokens = words(text)
    word_chars = sum(map(len, tokens))
    line_counts = Counter(line for line in (text or "").split("\n") if words(line))
    metrics = {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
    }
    dup_chars = {
        "dup_line_share": sum(
            (count - 1) * len("".join(words(line)))
            for line, count in line_counts.items()
        )
    }
    for n in range(2, 11):
        ngram_starts = defaultdict(list)
        for start, ngram in enumerate(sliding_windows(tokens, n)):
            ngram_starts[ngram].append(start)
        if n <= 4:
            ngram_dup_chars = [
                (len(starts) - 1) * len("".join(ngram))
                for ngram, starts in ngram_starts.items()
            ]
            dup_chars[f"top_{n}gram_share"] = max(ngram_dup_chars, default=0)
        else:
            dup_positions = get_covered_positions(
                (i for starts in ngram_starts.values() for i in starts[1:]), n
            )
            dup_chars[f"dup_{n}gram_share"] = sum(
                len(tokens[pos]) for pos in dup_positions
            )
        if n == 8:
            metrics["n_repeat_words"] = len(
                get_covered_positions(
                    (
                        i
                        for starts in ngram_starts.values()
                        if starts[1:]
                        for i in starts
                    ),
                    n,
                )
            )
    metrics["base_failed"] = len(tokens) < 20 or 100 * metrics[
        "n_repeat_words"
    ] > 30 * len(tokens)
    return metrics | {
        name: min(count / max(word_chars, 1), 1) for name, count in dup_chars.items()
    }
