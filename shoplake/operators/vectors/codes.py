"""Product quantization (PQ) of index members, so a search can scan compact codes instead of full vectors.

Each member's residual (its normalized vector minus its cell's centroid) is split into subvectors, and each subvector is
encoded as the index of its nearest codebook entry (Jégou, Douze and Schmid, 2011). The codes produce a shortlist of
candidates per query. Only those vectors are fetched and re-ranked by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup, prefilter_by_keys
from shoplake.operators.vectors.embeddings import (
    as_list_array,
    as_matrix,
    normalize_rows,
)
from shoplake.operators.vectors.index import VectorIndex, cell_means, probed_cells
from shoplake.operators.vectors.kmeans import (
    local_kmeans,
    nearest_centre,
    sample_vectors,
)
from shoplake.operators.vectors.nearest import (
    best_matches,
    cosine_similarities,
    rank_matches,
)
from shoplake.runtime import checkpoint
from shoplake.schemas import VECTOR_SIZE

# A code uses one byte per subvector, 1/16 the size of the original vector.
N_PARTS, N_ENTRIES = 8, 256
TRAINING_VECTORS = 32 * N_ENTRIES
VECTORS_PER_BLOCK = 2048
# Number of candidates fetched for re-ranking per requested neighbour.
SHORTLIST_FACTOR = 5

BLOCKS_SCHEMA = (
    "cell bigint, share bigint, centre array<float>, ids array<bigint>, codes binary"
)


@dataclass(frozen=True)
class QuantizedVectors:
    """Each row of ``blocks`` is a bounded shard (``share``) of a ``cell``, with its ``centre``, ``ids`` and ``codes``.

    ``codebooks`` is indexed by subvector, entry and dimension.
    """

    blocks: DataFrame
    codebooks: np.ndarray


def encode_members(
    index: VectorIndex, sample_size: int = TRAINING_VECTORS
) -> QuantizedVectors:
    """Encode all index members using codebooks trained on about ``sample_size`` of them."""
    centres = checkpoint(cell_means(index.members).toDF("cell", "centre"))
    sample = sample_vectors(
        index.members, sample_size / max(index.members.count(), 1), seed=2
    )
    return _encode_vectors(
        index.members, centres, _train_codebooks(lookup(sample, centres, "cell"))
    )


def update_code_blocks(
    quantized: QuantizedVectors, members: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the blocks of ``cells`` after upserting ``members`` by ``id``; a null ``cell`` deletes the member.

    Existing centroids are kept, so only upserted vectors are read and encoded. An emptied cell gets a block
    with null ``ids``.
    """
    upserts = members.dropna(subset="cell")
    existing_blocks = prefilter_by_keys(quantized.blocks, cells, "cell").join(
        cells, "cell"
    )
    existing_centres = existing_blocks.groupBy("cell").agg(
        F.first("centre").alias("known")
    )
    centres = (
        cell_means(upserts).toDF("cell", "mean").join(existing_centres, "cell", "full")
    )
    centres = checkpoint(
        centres.select(
            F.col("cell").cast("bigint"), F.coalesce("known", "mean").alias("centre")
        )
    )

    unchanged = _explode_codes(existing_blocks).join(members, "id", "left_anti")
    merged = checkpoint(
        unchanged.unionByName(
            _explode_codes(
                _encode_vectors(upserts, centres, quantized.codebooks).blocks
            )
        )
    )
    packed_codes = F.unhex(
        F.array_join(F.transform("rows.code", lambda code: F.hex(code)), "")
    )
    blocks = checkpoint(
        _pack_into_blocks(merged, "id", "code").select(
            "cell", "share", "rows.id", packed_codes.alias("codes")
        )
    )
    non_empty = lookup(blocks, centres, "cell").select(
        "cell", "share", "centre", F.col("id").alias("ids"), "codes"
    )
    return non_empty.unionByName(
        centres.select("cell").join(blocks, "cell", "left_anti"),
        allowMissingColumns=True,
    )


def search_codes(
    index: VectorIndex,
    quantized: QuantizedVectors,
    queries: DataFrame,
    k: int,
    shortlist_factor: int = SHORTLIST_FACTOR,
) -> DataFrame:
    """Like ``search_index``, but scan the probed cells' codes and re-rank ``shortlist_factor * k`` vectors per query."""
    queries = queries.select("query_id", "embedding")
    codebooks = quantized.codebooks

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            codes = np.frombuffer(block["codes"].as_buffer(), np.uint8).reshape(
                -1, N_PARTS
            )
            decoded = (
                codebooks[np.arange(N_PARTS), codes].reshape(len(codes), -1)
                + block["centre"].values
            )
            members = pa.table(
                {"id": block["ids"].values, "embedding": as_list_array(decoded)}
            )
            members = members.append_column(
                "cell", pa.repeat(block["cell"], len(codes))
            )
            block_queries = pa.Table.from_struct_array(block["rows"].values)
            yield from best_matches(
                block_queries, members, shortlist_factor * k
            ).to_batches()

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices = np.arange(batch.num_rows)
            similarity = cosine_similarities(
                as_matrix(batch, "asked"), row_indices, as_matrix(batch), row_indices
            )
            yield batch.select(["id", "query_id"]).append_column(
                "similarity", pa.array(similarity)
            )

    probes = checkpoint(
        _pack_into_blocks(checkpoint(probed_cells(index, queries, k)), "query_id")
    )
    probed_blocks = lookup(
        prefilter_by_keys(quantized.blocks, probes, "cell"),
        probes.drop("share"),
        "cell",
        spread_by=["share"],
    )
    approx_scores = probed_blocks.mapInArrow(
        scan_blocks, "id bigint, cell bigint, query_id bigint, similarity double"
    )
    candidates = checkpoint(
        rank_matches(approx_scores, shortlist_factor * k).select(
            "query_id", "cell", "id"
        )
    )
    candidate_vectors = lookup(
        candidates.drop("cell"),
        prefilter_by_keys(index.members, candidates, "cell").drop("cell"),
        "id",
    )
    pairs = candidate_vectors.join(queries.toDF("query_id", "asked"), "query_id")
    return rank_matches(
        pairs.mapInArrow(rescore, "id bigint, query_id bigint, similarity double"), k
    )


def _encode_vectors(
    members: DataFrame, centres: DataFrame, codebooks: np.ndarray
) -> QuantizedVectors:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = pa.RecordBatch.from_struct_array(batch["rows"].flatten())
            rows = rows.append_column(
                "centre", batch["centre"].take(batch["rows"].value_parent_indices())
            )
            codes = np.column_stack(
                list(map(nearest_centre, _residual_subvectors(rows), codebooks))
            ).astype(np.uint8)
            offsets = np.append(0, batch["rows"].value_lengths().to_numpy().cumsum())
            packed_codes = [
                codes[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
            ]
            ids = pa.ListArray.from_arrays(offsets, rows["id"])
            yield batch.drop_columns("rows").append_column("ids", ids).append_column(
                "codes", pa.array(packed_codes)
            )

    blocks = lookup(checkpoint(_pack_into_blocks(members, "id")), centres, "cell")
    encoded = blocks.select(
        F.col("cell").cast("bigint"), "share", "centre", "rows"
    ).mapInArrow(encode, BLOCKS_SCHEMA)
    return QuantizedVectors(checkpoint(encoded), codebooks)


def _explode_codes(blocks: DataFrame) -> DataFrame:
    id_code_pairs = F.transform(
        "ids",
        lambda id, i: F.struct(id, F.substring("codes", i * N_PARTS + 1, N_PARTS)),
    )
    return blocks.select("cell", F.inline(id_code_pairs)).toDF("cell", "id", "code")


def _pack_into_blocks(
    vectors: DataFrame, key: str, value_col: str = "embedding"
) -> DataFrame:
    """Collect ``key, value_col`` structs into ``rows`` per ``cell``, hashing large cells into shards (``share``)."""
    block_counts = vectors.groupBy("cell").agg(
        F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias("n_blocks")
    )
    with_counts = lookup(vectors, checkpoint(block_counts), "cell", spread_by=[key])
    blocks = with_counts.groupBy(
        "cell", F.pmod(F.xxhash64(key), F.col("n_blocks")).alias("share")
    )
    return blocks.agg(F.collect_list(F.struct(key, value_col)).alias("rows"))


def _residual_subvectors(members: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return np.split(
        normalize_rows(as_matrix(members)) - as_matrix(members, "centre"),
        N_PARTS,
        axis=1,
    )


def _train_codebooks(sample: DataFrame) -> np.ndarray:
    """Train one codebook per subspace in parallel. Entries repeat if there are too few distinct subvectors."""

    def train(rows: pa.Table) -> pa.Table:
        subspace = rows["part"][0].as_py()
        entries = local_kmeans(
            _residual_subvectors(rows.sort_by("id"))[subspace], N_ENTRIES, seed=subspace
        )
        return pa.table({"part": [subspace], "entries": [entries.tolist()]})

    replicated = sample.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(N_PARTS - 1)))
    ).repartition(N_PARTS, "part")
    codebooks = np.zeros((N_PARTS, N_ENTRIES, VECTOR_SIZE // N_PARTS))
    for subspace, entries in (
        replicated.groupBy("part")
        .applyInArrow(train, "part long, entries array<array<double>>")
        .collect()
    ):
        codebooks[subspace] = np.resize(entries, codebooks[subspace].shape)
    return codebooks
