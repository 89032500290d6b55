"""Pure-Python reference implementations of the operators, over lists of (doc_id, text)."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import product, takewhile

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ngrams(tokens, n):
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def covered_positions(starts, n):
    return {position for start in starts for position in range(start, start + n)}


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def contamination(docs, benchmark_items, n=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    inverted_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if item_tokens := tokenize(text):
            for ngram in ngrams(item_tokens, min(n, len(item_tokens))):
                inverted_index[ngram].add("" if item_id is None else str(item_id))
    lengths = {len(ngram) for ngram in inverted_index}
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= inverted_index[ngram]
        yield doc_id, len(tokens), len(matched_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), bool(matched_positions)


def repeated_passages(docs, n=50):
    """Yield each document's id, its words and the word positions to remove."""
    min_rank = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        for ngram in ngrams(words(text), n):
            min_rank.setdefault(ngram, rank(doc_id))
    for doc_id, text in docs:
        tokens = words(text)
        yield doc_id, tokens, covered_positions(
            (
                i
                for i, ngram in enumerate(ngrams(tokens, n))
                if min_rank[ngram] < rank(doc_id)
            ),
            n,
        )


def repeated_bytes(docs, n=200):
    """Yield each document's id, its bytes and the byte offsets to remove."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        data[i : i + n] for _, data in encoded for i in range(len(data) - n + 1)
    )
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - n + 1):
            if counts[data[i : i + n]] > 1:
                removal_mask[i : i + n] = b"\1" * n
        yield doc_id, data, {i for i, flag in enumerate(removal_mask) if flag}


def without_repeated_lines(docs, min_bytes=20):
    """Yield each document's id and deduplicated text, comparing it with all earlier documents at every line offset."""

    def get_nonblank_lines(text):
        return [
            (line_no, line.strip())
            for line_no, line in enumerate(text.encode().split(b"\n"))
            if line.strip()
        ]

    for doc_id, text in docs:
        lines, duplicate_indices = get_nonblank_lines(text), set()
        for other_lines in (
            get_nonblank_lines(other_text)
            for other_id, other_text in docs
            if other_id < doc_id
        ):
            for i, j in product(range(len(lines)), range(len(other_lines))):
                block = list(
                    takewhile(
                        lambda pair: pair[0][1] == pair[1][1],
                        zip(lines[i:], other_lines[j:]),
                    )
                )
                if sum(len(line) for (_, line), _ in block) >= min_bytes:
                    duplicate_indices.update(range(i, i + len(block)))
        removed_lines = {
            line_no
            for start, end in runs(duplicate_indices)
            for line_no in range(lines[start][0], lines[end - 1][0] + 1)
        }
        yield doc_id, "\n".join(without(text.split("\n"), removed_lines))


def runs(positions):
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` intervals."""
    starts = sorted(i for i in positions if i - 1 not in positions)
    return list(zip(starts, sorted(i + 1 for i in positions if i + 1 not in positions)))


def without(tokens, positions):
    return [token for i, token in enumerate(tokens) if i not in positions]


def simhash(text, n=3):
    tokens = words(ascii_lower(text))
    shingles = Counter(ngrams(tokens, min(n, len(tokens))) if tokens else [])
    hashes = [
        (xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(c for h, c in hashes if h >> bit & 1) > shingles.total()
    )


def simhash_groups(docs, max_distance=2):
    fingerprints = [simhash(text) for _, text in docs]
    groups = {}
    for start in set(fingerprints):
        queue = [start] if start not in groups else []
        for value in queue:
            neighbours = [
                other
                for other in set(fingerprints) - groups.keys()
                if (other ^ value).bit_count() <= max_distance
            ]
            groups.update(dict.fromkeys(neighbours, start))
            queue += neighbours
    ids_by_group = defaultdict(list)
    for (doc_id, _), value in zip(docs, fingerprints):
        ids_by_group[groups[value]].append(doc_id)
    return [
        (doc_id, f"{value:016x}", min(ids_by_group[groups[value]], key=rank))
        for (doc_id, _), value in zip(docs, fingerprints)
    ]


def repetition_stats(text, lengths=range(5, 11)):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    duplicate_lines = Counter(lines) - Counter(set(lines))

    def count_duplicate_ngram_chars(n):
        first_positions = {}
        duplicate_starts = (
            i
            for i, ngram in enumerate(ngrams(tokens, n))
            if first_positions.setdefault(ngram, i) < i
        )
        return sum(len(tokens[i]) for i in covered_positions(duplicate_starts, n))

    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": duplicate_lines.total(),
        "n_repeat_words": len(
            covered_positions(
                (i for i, ngram in enumerate(ngrams(tokens, 3)) if counts[ngram] > 1), 3
            )
        ),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines.elements() for word in words(line)
        ),
        "dup_ngram_chars": {n: count_duplicate_ngram_chars(n) for n in lengths},
    }


def conversation_digests(rows):
    """From rows of (conv_id, turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((rank(turn), role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        replies = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(replies), sha256(replies)
