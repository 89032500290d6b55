"""Read product embeddings, and save, load and update their vector index in an output folder."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.merging import upsert_rows
from shoplake.operators.vectors.codes import (
    QuantizedVectors,
    encode_members,
    update_code_blocks,
)
from shoplake.operators.vectors.embeddings import (
    as_list_array,
    as_matrix,
    filter_valid_vectors,
)
from shoplake.operators.vectors.index import TopCentres, VectorIndex, build_index
from shoplake.operators.vectors.revisions import (
    deduplicate_vector_updates,
    compute_index_update,
)
from shoplake.runtime import checkpoint, checkpoint_with_count
from shoplake.schemas import PRODUCT_VECTORS
from shoplake.sources.output import Layout, OutputFolder
from shoplake.sources.tables import read_table

MEMBERS = "index_members"
CELLS = "index_cells"
CODES = "index_codes"

# Refit the centroids, codebooks and probe counts once changes exceed this fraction of the fitted vectors.
MAX_CHURN_FRACTION = 0.5

# Small row groups let a search skip the cells that it does not probe.
MEMBERS_LAYOUT = Layout(
    sort_by=["cell", "id"],
    ranged=True,
    options={"parquet.block.row.count.limit": "4096"},
)
CODES_LAYOUT = Layout(
    sort_by=["cell", "share"],
    ranged=True,
    options={
        "parquet.block.row.count.limit": "64",
        "parquet.bloom.filter.enabled#cell": "true",
        "parquet.bloom.filter.expected.ndv#cell": "1024",
    },
)


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid product vectors as ``id, embedding``."""
    return filter_valid_vectors(read_table(spark, data_dir, PRODUCT_VECTORS)).toDF(
        "id", "embedding"
    )


def save_index(
    output: OutputFolder, index: VectorIndex, codes: QuantizedVectors | None = None
) -> None:
    """Write all index levels and any quantized ``codes``, sorted by cell so that searches read only probed cells."""
    levels = [index]
    while isinstance(centroids := levels[-1].centres, VectorIndex):
        levels.append(centroids)
    with output.transaction() as txn:
        for height, level in enumerate(levels):
            txn.replace(f"{MEMBERS}_{height}", level.members, layout=MEMBERS_LAYOUT)
        txn.replace(CELLS, _cells_to_df(output.spark, centroids))
        txn.notes["n_probes"] = [level.n_probes for level in levels]
        txn.notes["codebooks"] = codes and codes.codebooks.tolist()
        if codes:
            txn.replace(CODES, codes.blocks, layout=CODES_LAYOUT)
        txn.notes.update(n_fitted=txn.entry(f"{MEMBERS}_0").n_rows, n_changed=0)


def upsert_vectors(output: OutputFolder, updates: DataFrame, k: int) -> int:
    """Upsert ``id, embedding`` rows into the stored index and its codes in one commit. Return the changed id count.

    Ids without a valid vector are deleted. Only changed members and the codes of their cells are written, unless
    churn exceeds ``MAX_CHURN_FRACTION``, which triggers a full rebuild tuned for top-``k`` search. Idempotent.
    """
    index = load_index(output)
    codes = load_codes(output)
    updates = checkpoint(deduplicate_vector_updates(updates))
    indexed_vectors = index.members.select("id", "embedding")
    previous_vectors = indexed_vectors.join(
        updates.select("id"), "id", "left_semi"
    ).toDF("id", "held")
    changes, n_changes = checkpoint_with_count(
        updates.join(previous_vectors, "id", "left")
        .filter("NOT embedding <=> held")
        .drop("held")
    )
    if not n_changes:
        return 0
    n_changes_since_fit = output.notes.get("n_changed", 0) + n_changes
    if n_changes_since_fit > MAX_CHURN_FRACTION * output.notes.get("n_fitted", 0):
        index = build_index(
            upsert_rows(indexed_vectors, changes, ["id"]).dropna(subset="embedding"), k
        )
        save_index(output, index, codes and encode_members(index))
        return n_changes

    index_update = compute_index_update(index, changes)
    with output.transaction() as txn:
        for height, members in enumerate(index_update.levels):
            txn.upsert(f"{MEMBERS}_{height}", members, ["id"])
        if index_update.top:
            txn.replace(CELLS, _cells_to_df(output.spark, index_update.top))
        if codes:
            txn.upsert(
                CODES,
                update_code_blocks(codes, index_update.levels[0], index_update.cells),
                ["cell"],
            )
        txn.notes["n_changed"] = n_changes_since_fit
    return n_changes


def load_index(output: OutputFolder) -> VectorIndex:
    cells = output.read(CELLS).toArrow().sort_by("cell")
    index = TopCentres(as_matrix(cells), cells["size"].to_numpy())
    for height, n_probes in reversed(list(enumerate(output.notes["n_probes"]))):
        index = VectorIndex(
            output.read(f"{MEMBERS}_{height}").filter("cell IS NOT NULL"),
            index,
            n_probes,
        )
    return index


def load_codes(output: OutputFolder) -> QuantizedVectors | None:
    """Load the index's quantized vectors, or return None if it was saved without them."""
    codebooks = output.notes.get("codebooks")
    return codebooks and QuantizedVectors(
        output.read(CODES).filter("ids IS NOT NULL"), np.array(codebooks)
    )


def _cells_to_df(spark: SparkSession, centroids: TopCentres) -> DataFrame:
    cells = pa.table(
        {
            "cell": range(len(centroids.sizes)),
            "size": centroids.sizes,
            "embedding": as_list_array(centroids.vectors),
        }
    )
    return spark.createDataFrame(cells).coalesce(1)
