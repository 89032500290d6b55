"""Train codebooks on a table of vectors, and turn vectors into codes and back.

Each task sorts bounded runs of its vectors' parts along a Hilbert curve, and stores them once as blocks in the
shared folder. A round reads the blocks and sends one sum per task and entry to be added up. So no vector is ever
shuffled, and one that fills a third of the table just makes blocks that their stored sums settle. All arithmetic is
in whole numbers, which makes the result independent of partitions, block sizes and retries.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.llm.arrays import binary_array, struct_array
from shoplake.llm.codes.blocks import BLOCK_SCHEMA, OVERFLOW_MESSAGE, PointBlocks
from shoplake.llm.codes.hilbert import hilbert_order
from shoplake.llm.corpus import materialize, with_struct_fields
from shoplake.runtime import release_checkpoints

BLOCK_SIZE = 64
# A task sorts about this many components at a time, and evaluates this many blocks.
COMPONENTS_PER_CHUNK = 1 << 22
BLOCKS_PER_STEP = 256


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer ``entries`` by part, entry and position, for components that were multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """The SHA-256 of all components in decimal, joined by commas, which tells whose codes a table holds."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_json(self) -> str:
        return json.dumps(
            {
                "scale": self.scale,
                "shape": self.entries.shape,
                "entries": self.entries.ravel().tolist(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        fields = json.loads(text)
        return cls(
            np.array(fields["entries"], np.int64).reshape(fields["shape"]),
            fields["scale"],
        )

    def decode(self, code: Column) -> Column:
        """The vector that a ``code`` stands for."""
        books = typed_literal(
            (self.entries / self.scale).tolist(), "array<array<array<double>>>"
        )
        numbers = [
            F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10)
            for part in range(len(self.entries))
        ]
        return F.concat(
            *(books[part][number.cast("int")] for part, number in enumerate(numbers))
        )

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """``vectors`` as integers by part, vector and position: scaled, rounded down, and filled up with zeros."""
        n_parts, _, width = self.entries.shape
        lengths = pc.list_value_length(vectors).to_numpy()
        values = np.floor(
            pc.list_flatten(vectors).to_numpy().astype(np.float64) * self.scale
        )
        if lengths.max(initial=0) > n_parts * width:
            raise ValueError(
                f"the codebooks take vectors of up to {n_parts * width} components"
            )
        if np.abs(values).max(initial=0) >= 2**31:
            raise ValueError(OVERFLOW_MESSAGE)
        grid = np.zeros((len(lengths), n_parts * width), np.int64)
        grid[np.arange(n_parts * width) < lengths[:, None]] = values
        return grid.reshape(len(lengths), n_parts, width).swapaxes(0, 1)


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
    block_size: int = BLOCK_SIZE,
) -> Codebooks:
    """One codebook for each of ``n_parts`` equal parts of ``embedding``, by Lloyd's algorithm over all rows.

    A component x counts as floor(``scale`` * x). The entries start as the parts of the vectors with the smallest
    ``vec_id``. Each round moves an entry to the mean, rounded down, of the parts nearest to it, if there are any.

    Vectors that are null, or hold a null or non-finite component, are left out. The others, even empty ones, are
    filled up with zeros to the longest one and to a multiple of ``n_parts``. Repeated rows count each time; null ids
    come last, and equal ones go by their vectors. With fewer vectors than ``n_entries`` there is one entry for each,
    and so none for an empty table. Components too large for exact squared distances in 64 bits are refused.
    """
    if min(n_parts, n_entries, scale, block_size) < 1 or n_entries > 256:
        raise ValueError(
            "sizes must be positive, and a codebook has at most 256 entries"
        )
    usable = vectors.filter(_is_valid_embedding()).select("vec_id", "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    codebooks = Codebooks(
        np.zeros((n_parts, 0, math.ceil((longest or 1) / n_parts)), np.int64), scale
    )
    if longest is None:
        return codebooks
    first = (
        usable.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    codebooks = Codebooks(
        codebooks.parts_of(first["embedding"].combine_chunks()), scale
    )
    return refine_codebooks(vectors, codebooks, n_rounds, block_size)


def refine_codebooks(
    vectors: DataFrame,
    codebooks: Codebooks,
    n_rounds: int = 6,
    block_size: int = BLOCK_SIZE,
) -> Codebooks:
    """``codebooks`` after further rounds of ``train_codebooks``, on the same vectors or on others that have drifted.

    Training in instalments gives exactly the entries of training at once. Rows are treated as there, but need no id.
    Without a usable vector nothing moves, and codebooks without entries stay so. A vector too long for them is refused.
    """
    if not codebooks.entries.size:
        return codebooks
    blocks = materialize(
        _build_blocks(
            vectors.filter(_is_valid_embedding()).select("embedding"),
            codebooks,
            block_size,
        )
    )
    for _ in range(n_rounds):
        earlier = codebooks
        codebooks = Codebooks(
            _update_centroids(blocks, codebooks.entries), codebooks.scale
        )
        if np.array_equal(earlier.entries, codebooks.entries):
            break
    release_checkpoints(blocks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """The rows with a usable ``embedding``, as ``train_codebooks`` defines it, with their ``code`` and ``error``.

    The code has a byte per part: the number of its nearest entry, the lowest among equals. The error sums the squared
    distances from these, in scaled units. Each row is coded on its own, without a shuffle, whatever its id. Other
    columns pass through, those with these two names are replaced, and an empty table stays empty.
    """

    def encode(batch: pa.Array) -> pa.Array:
        parts = codebooks.parts_of(batch)
        if len(batch) and not codebooks.entries.size:
            raise ValueError("the codebooks were trained on no vector")
        codes = np.zeros((len(batch), len(parts)), np.uint8)
        errors = np.zeros(len(batch), np.int64)
        for part, points in enumerate(parts if len(batch) else ()):
            order = hilbert_order(points)
            codes[order, part], distances = PointBlocks.of(
                points[order], block_size
            ).nearest(codebooks.entries[part])
            errors[order] += distances
            if errors.min() < 0:
                raise ValueError(OVERFLOW_MESSAGE)
        code = binary_array(codes, np.arange(len(batch) + 1) * len(parts))
        return struct_array(code=code.cast(pa.binary()), error=errors)

    coded = F.arrow_udf(encode, "code binary, error long").asNondeterministic()
    return with_struct_fields(vectors.filter(_is_valid_embedding()), coded("embedding"))


def _is_valid_embedding() -> Column:
    # Not-a-number sorts above infinity, so the extremes tell whether all components are finite.
    vector = F.col("embedding")
    extent = F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
    return (F.array_size(F.array_compact(vector)) == F.array_size(vector)) & (
        extent < math.inf
    )


def _build_blocks(
    vectors: DataFrame, codebooks: Codebooks, block_size: int
) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_vector_chunks(
            batches, COMPONENTS_PER_CHUNK // codebooks.entries[:, 0].size
        ):
            for part, points in enumerate(codebooks.parts_of(run)):
                rows = PointBlocks.of(
                    points[hilbert_order(points)], block_size
                ).to_rows()
                yield pa.record_batch(
                    {"part": np.full(len(rows["size"]), part, np.int32), **rows}
                )

    return vectors.mapInArrow(cut, f"part int, {BLOCK_SCHEMA}")


def _iter_vector_chunks(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Array]:
    """The vectors of a task in runs, each ending with the batch that brings it to ``n_rows``."""
    run = []
    for batch in filter(len, batches):
        run.append(batch["embedding"])
        if sum(map(len, run)) >= n_rows:
            yield pa.concat_arrays(run)
            run = []
    if run:
        yield pa.concat_arrays(run)


def _update_centroids(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries after one round. One row per component of the codebooks is collected."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(entries.shape[:2], np.int64)
        sums = np.zeros_like(entries)
        for batch in batches:
            for part in pc.unique(batch["part"]).to_pylist():
                rows = batch.filter(pc.equal(batch["part"], part))
                for start in range(0, len(rows), BLOCKS_PER_STEP):
                    some = PointBlocks.from_rows(
                        rows.slice(start, BLOCKS_PER_STEP), entries.shape[2]
                    )
                    for total, gain in zip((counts, sums), some.totals(entries[part])):
                        total[part] += gain
        part, entry = np.nonzero(counts)
        totals = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.record_batch(
            {"part": part, "entry": entry, "n": counts[part, entry], "totals": totals}
        )

    partials = blocks.mapInArrow(
        add_up, "part long, entry long, n long, totals array<long>"
    )
    components = partials.select(
        "part", "entry", "n", F.posexplode("totals").alias("position", "total")
    )
    exact_sum = F.sum(F.col("total").cast("decimal(28,0)"))
    totals = components.groupBy("part", "entry", "position").agg(F.sum("n"), exact_sum)
    moved = entries.copy()
    for part, entry, position, count, total in totals.collect():
        moved[part, entry, position] = int(total) // count
    return moved
