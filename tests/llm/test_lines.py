import random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.lines import PAIRING, remove_repeated_lines
from shoplake.llm.patience import find_common_blocks
from tests.llm.brute_force import rank, without_repeated_lines
from tests.llm.corpora import (
    make_edge_case_docs,
    as_multiset,
    frame,
    prose,
    sample_rows,
)

A, B, C, D = (prose(seed, 8) for seed in "ABCD")


def deduplicate_lines(spark, *texts):
    result = remove_repeated_lines(
        frame(spark, [(i, "\n".join(lines)) for i, lines in enumerate(texts)])
    )
    return [row.text.split("\n") for row in sorted(result.collect())]


def contents(lines):
    return [content for line in lines if (content := line.encode().strip())]


def assert_dedup_sound_and_complete(docs, rows):
    """Assert that only blocks found in their earlier source are removed, including all copied lines of 20+ bytes."""
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in docs}
    first_doc_by_line = {}
    normalized_texts = {
        doc_id: b"\n".join([b"", *contents(lines), b""])
        for doc_id, lines in lines_by_doc.items()
    }
    for doc_id in sorted(lines_by_doc, key=rank, reverse=True):
        first_doc_by_line.update(dict.fromkeys(contents(lines_by_doc[doc_id]), doc_id))
    assert len(rows) == len(docs) and any(row.blocks for row in rows)
    for row in rows:
        lines, removed = lines_by_doc[row.doc_id], {
            index for start, end, _ in row.blocks for index in range(start, end)
        }
        for start, end, source_id in row.blocks:
            block = contents(lines[start:end])
            assert source_id < row.doc_id and sum(map(len, block)) >= 20
            assert b"\n".join([b"", *block, b""]) in normalized_texts[source_id]
        retained_lines = [
            lines[index] for index in sorted(set(range(len(lines))).difference(removed))
        ]
        assert row.text == "\n".join(retained_lines)
        assert (row.n_lines, row.n_removed_lines) == (
            len(contents(lines)),
            len(contents(lines[i] for i in removed)),
        )
        assert all(
            first_doc_by_line[line] == row.doc_id
            for line in contents(retained_lines)
            if len(line) >= 20
        )


@given(
    st.lists(st.integers(0, 8), max_size=30), st.lists(st.integers(0, 8), max_size=30)
)
def test_aligned_blocks_are_equal_and_in_order(a, b):
    blocks = find_common_blocks(a, b)
    assert all(a[i : i + n] == b[j : j + n] for i, j, n in blocks)
    assert all(
        i + n <= next_i and j + n <= next_j
        for (i, j, n), (next_i, next_j, _) in zip(blocks, blocks[1:])
    )
    assert bool(blocks) == bool(set(a) & set(b))


@given(st.permutations(range(12)))
def test_alignment_of_distinct_items_is_longest_common_subsequence(a):
    lcs_lengths = []
    for value in a:
        lcs_lengths.append(
            1
            + max(
                (n for prev_value, n in zip(a, lcs_lengths) if prev_value < value),
                default=0,
            )
        )
    assert sum(n for _, _, n in find_common_blocks(a, range(12))) == max(lcs_lengths)


def test_alignment_prefers_unique_lines_over_frequent_lines():
    assert find_common_blocks("x}}}U", "yU}}}") == [(4, 1, 1)]


@pytest.mark.parametrize(
    "earlier, later, expected",
    [
        ([A, "ok", B], [C, f"  {A}\r", "", "ok", B, "", D], [C, "", D]),
        ([A, "ok", B], [C, "ok", D], [C, "ok", D]),
        ([A, B, C], [C, B, D, A, A], [D]),
        (list("abcdefghijklmnopqrstuvwxyz"), [A, *"cdefghijklmnopqrstuvw"], [A]),
    ],
    ids=[
        "short line inside a block",
        "short line alone",
        "moved and repeated blocks",
        "block of short lines",
    ],
)
def test_removes_duplicate_blocks_from_later_document(spark, earlier, later, expected):
    assert deduplicate_lines(spark, earlier, later) == [earlier, expected]


def test_earlier_single_line_match_does_not_mask_enclosing_block(spark):
    thread = ["Quote", A, "Reply", "Share"]
    assert deduplicate_lines(spark, [A], thread, thread) == [
        [A],
        ["Quote", "Reply", "Share"],
        [""],
    ]


@pytest.mark.parametrize("section_lines", [1, 7, 256])
def test_line_dedup_matches_brute_force_for_any_section_size(spark, section_lines):
    rng = random.Random(2)
    pool = ["", " ", *"abc", "Reply", "Share this", *(prose(n, 5) for n in range(25))]
    texts = [rng.choices(pool, k=rng.randrange(40)) for _ in range(30)]
    for _ in range(40):
        copied = rng.choice(texts)
        texts.append(
            rng.choices(pool, k=3)
            + copied[rng.randrange(9) :]
            + rng.choices(pool, k=3)
            + copied[:9]
        )
    docs = list(zip(rng.sample(range(500), len(texts)), map("\n".join, texts)))
    actual = remove_repeated_lines(
        frame(spark, docs), section_lines=section_lines
    ).select("doc_id", "text")
    assert as_multiset(actual.collect()) == as_multiset(without_repeated_lines(docs))


def test_pairing_hash_collision_does_not_remove_distinct_lines(spark, monkeypatch):
    def colliding_hash(content, purpose):
        return 0 if purpose == PAIRING else xxhash.xxh32_intdigest(content)

    monkeypatch.setattr("shoplake.llm.lines._hash", colliding_hash)
    # Every line now resolves to the first document as its source, but only one of the later lines occurs there.
    assert deduplicate_lines(spark, [A, B], [C, B], [D], [D]) == [[A, B], [C], [D], [D]]


def test_handles_frequent_lines_many_duplicates_and_long_texts(spark, no_broadcast):
    rng = random.Random(1)
    long_doc = [f"line {i}" for i in range(40_000)]
    pool = [prose(i, rng.choice([1, 8])) for i in range(60)]
    docs = [
        (i, "\n".join([A, *rng.choices(pool, k=rng.randrange(9)), prose(-i, 6)]))
        for i in range(1, 1500)
    ]
    docs += [(i, f"{B}\n{C}") for i in range(1500, 3000)] + [
        (0, "\n".join([*long_doc, A])),
        (3000, "\n".join(long_doc[255:])),
    ]
    rows = remove_repeated_lines(frame(spark, docs)).collect()
    assert_dedup_sound_and_complete(docs, rows)
    assert [row.doc_id for row in rows if row.text and row.doc_id >= 1500] == [1500]


def test_handles_edge_case_rows(spark):
    first_text = prose("one", 120)
    second_text = prose("other", 120)
    duplicates = [(7, f"  {first_text}\n"), (None, second_text)]
    expected = [
        (doc_id, "" if (doc_id, text) in duplicates else text or "")
        for doc_id, text in make_edge_case_docs()
    ]
    assert as_multiset(
        remove_repeated_lines(frame(spark, make_edge_case_docs()))
        .select("doc_id", "text")
        .collect()
    ) == as_multiset(expected)


def test_report_is_sound_and_complete(spark, sample):
    docs = sample_rows(sample, "documents", "doc_id, text")
    assert_dedup_sound_and_complete(
        docs, queries.line_dedup(spark, sample.path).collect()
    )
