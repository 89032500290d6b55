import os
import random
from collections import Counter, defaultdict

import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.packing import BinIndex, assemble_sequences, pack_documents
from shoplake.llm.tokens import Tokenizer
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs,
    as_multiset,
    frame,
    make_overlapping_docs,
    prose,
    sample_rows,
)

SIZED_DOCS_SCHEMA = "doc_id long, text string, length long, source string, cluster long"


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that uses Hugging Face tokenizers with the same vocabulary."""
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference.encode_special_tokens = True
    return lambda text: [
        *reference.encode(text or "", add_special_tokens=False).ids,
        reference.token_to_id("<|endoftext|>"),
    ]


def collect_packing_plan(docs, **options):
    return pack_documents(
        docs, F.col("length"), F.col("source"), F.col("cluster"), **options
    ).collect()


def assert_valid_packing(plan, lengths, capacity):
    """Assert that each token is packed once, with no gaps or source/cluster conflicts; return the fill ratio."""
    assert as_multiset(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in plan
    ) == as_multiset(
        (doc_id, start, min(capacity, n - start))
        for doc_id, n in lengths
        for start in range(0, n or 0, capacity)
    )
    sequences = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk.offset):
        previous_chunks = sequences[chunk.sequence_id]
        assert (
            sum(other.n_tokens for other in previous_chunks)
            == chunk.offset
            <= capacity - chunk.n_tokens
        )
        for column in ("source", "cluster"):
            assert chunk[column] is None or chunk[column] not in [
                other[column] for other in previous_chunks
            ]
        previous_chunks.append(chunk)
    return sum(chunk.n_tokens for chunk in plan) / (capacity * len(sequences))


@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from([0, 1, 2, 4]),
            st.sampled_from([0, 1, 2]),
        ),
        min_size=30,
    )
)
def test_bin_index_selects_best_fit_bin_without_conflicts(chunks):
    bins = BinIndex(12)
    chunks_by_bin = defaultdict(list)
    for size, source, cluster in chunks:
        bin_loads = {
            bin_id: sum(n for n, _, _ in packed)
            for bin_id, packed in chunks_by_bin.items()
            if not any(
                source & other_source or cluster & other_cluster
                for _, other_source, other_cluster in packed
            )
        }
        bin_id, offset = bins.place(size, source, cluster)
        assert offset == max(
            (n for n in bin_loads.values() if n + size <= 12), default=0
        )
        assert bin_loads[bin_id] == offset if offset else bin_id not in chunks_by_bin
        chunks_by_bin[bin_id].append((size, source, cluster))


def test_single_shard_plan_matches_best_fit_decreasing(spark):
    rng, bins, expected = random.Random(3), [], []
    rows = [
        (i, "", rng.randint(1, 100), rng.choice("abcdefgh"), rng.randrange(150))
        for i in range(400)
    ]
    for doc_id, _, size, source, cluster in sorted(
        rows, key=lambda row: (-row[2], row[0])
    ):
        candidates = [
            bin_
            for bin_ in bins
            if bin_[1] + size <= 100 and bin_[2].isdisjoint([source, cluster])
        ]
        bin_id, load, labels = max(
            reversed(candidates),
            key=lambda bin_: bin_[1],
            default=(len(bins), 0, set()),
        )
        bins = [
            *(bin_ for bin_ in bins if bin_[0] != bin_id),
            (bin_id, load + size, labels | {source, cluster}),
        ]
        expected.append((doc_id, bin_id, load))
    plan = collect_packing_plan(frame(spark, rows, SIZED_DOCS_SCHEMA), capacity=100)
    assert as_multiset(
        (chunk.doc_id, chunk.sequence_id, chunk.offset) for chunk in plan
    ) == as_multiset(expected)


def test_distributes_skewed_source_and_cluster_deterministically(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            "",
            rng.randrange(20, 400),
            rng.choice(["hot", f"s{i % 9}", None]),
            max(i, 1000),
        )
        for i in range(3000)
    ]
    rows += [
        (None, None, 5, None, None),
        (1, "", 0, "hot", 1),
        (2, "", None, "hot", 1),
        *[(3, "", 9, "a", 2)] * 2,
    ]
    rows += [(4, "long", 100_000, "hot", None), (5, "", 256, "hot", None)]
    plan = collect_packing_plan(
        frame(spark, rows, SIZED_DOCS_SCHEMA), capacity=256, pieces_per_shard=1000
    )
    assert assert_valid_packing(plan, [(row[0], row[2]) for row in rows], 256) > 0.93
    assert (
        len({chunk.sequence_id >> 32 for chunk in plan if chunk.cluster == "1000"}) == 5
    )
    repartitioned_df = frame(spark, rows[::-1], SIZED_DOCS_SCHEMA).repartition(7)
    assert as_multiset(
        collect_packing_plan(repartitioned_df, capacity=256, pieces_per_shard=1000)
    ) == as_multiset(plan)


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    plan = collect_packing_plan(
        frame(spark, [(None, None, 3, None, None)] * 999, SIZED_DOCS_SCHEMA),
        capacity=30,
        pieces_per_shard=100,
    )
    assert assert_valid_packing(plan, [(None, 3)] * 999, 30) > 0.99
    assert (
        sorted(Counter(chunk.sequence_id >> 32 for chunk in plan).values())
        == [99] + [100] * 9
    )


def test_token_counts_and_ids_match_reference_tokenizer(spark, encode):
    rng = random.Random(1)
    alphabet = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "a",
        "'s",
        "7",
        "é",
        "!",
        "€",
        "<|endoftext|>",
    ]
    alphabet += [" \x00", " \x01", "\x00"]
    docs = [
        *make_edge_case_docs(),
        (0, prose(1, 100_000)),
        *((i, "".join(rng.choices(alphabet, k=20))) for i in range(500)),
    ]
    docs = [*docs, (0, "\n" * 1_100_000 + "far down")]
    tokenizer = Tokenizer()
    for text, ids, count in (
        frame(spark, docs).select("text", tokenizer.ids(), tokenizer.count()).collect()
    ):
        assert ids == encode(text) and count == len(ids)


def test_assembled_sequences_contain_all_tokens(spark, encode):
    rows = make_overlapping_docs(1, 40, 60) + make_edge_case_docs()
    tokenizer = Tokenizer()
    docs = frame(spark, rows)
    plan = pack_documents(
        docs, tokenizer.count(), F.lit(None), F.col("text"), capacity=128
    )
    chunks = [
        (doc_id, sequence.tokens[start:end])
        for sequence in assemble_sequences(docs, plan, tokenizer.ids()).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    ]
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert as_multiset(chunks) == as_multiset(
        (doc_id, ids[i : i + 128])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 128)
    )


def test_report_packs_all_tokens_and_separates_near_duplicates(spark, sample, encode):
    docs = sample_rows(sample, "documents", "doc_id, text")
    plan = queries.best_fit_packing(spark, sample.path).collect()
    assert (
        assert_valid_packing(
            plan, [(doc_id, len(encode(text))) for doc_id, text in docs], 2048
        )
        > 0.98
    )
    clusters = {
        doc_id: str(component)
        for doc_id, _, component in brute_force.simhash_groups(docs)
    }
    assert all(chunk.cluster == clusters[chunk.doc_id] for chunk in plan)
