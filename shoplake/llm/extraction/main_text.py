"""Train the block classifier on labelled pages and use it to extract the main text from a DataFrame of pages."""

import json
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.corpus import text_bytes, make_text_udf
from shoplake.llm.extraction.crf import ChainModel, fit_chain_model
from shoplake.llm.extraction.dom import Page
from shoplake.llm.extraction.features import build_observations
from shoplake.llm.extraction.names import learn_boilerplate_names
from shoplake.llm.patience import find_common_blocks


@dataclass(frozen=True)
class Extractor:
    """A trained extractor: the CRF (``chain``) and the learned boilerplate ``names`` used to build its features."""

    chain: ChainModel
    names: frozenset[str]

    def to_json(self) -> str:
        return json.dumps({"chain": asdict(self.chain), "names": sorted(self.names)})

    @classmethod
    def from_json(cls, text: str) -> Self:
        data = json.loads(text)
        return cls(ChainModel(**data["chain"]), frozenset(data["names"]))


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> Extractor:
    """Train an extractor on pages with ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

    At most ``max_pages`` pages are used, sampled by hash. A block is labelled as main text if it aligns with
    a line of ``main_text``. Nulls are treated as empty strings. Raises ``ValueError`` if no page contains text.
    """
    pages = labelled_pages.select(
        text_bytes("html").alias("html"), text_bytes("main_text").alias("main_text")
    )
    examples = []
    for source, main_text in (
        pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    ):
        page = Page(source.decode(errors="replace"))
        lines = [
            " ".join(line.split())
            for line in main_text.decode(errors="replace").split("\n")
        ]
        labels = [0] * len(page.blocks)
        for start, _, length in find_common_blocks(
            [block.text for block in page.blocks], lines
        ):
            labels[start : start + length] = [1] * length
        examples.append((page, labels))
    names = learn_boilerplate_names(examples)
    return Extractor(
        fit_chain_model(
            [(build_observations(page, names), labels) for page, labels in examples]
        ),
        names,
    )


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Add ``text``, the blocks of ``html`` that ``model`` classifies as main text, and its length ``n_chars``.

    Character references are decoded, whitespace within a block (including ``<br>``) is collapsed to one space, and
    blocks are joined with newlines in document order. Scripts, styles, controls and hidden elements are ignored.
    A null or empty page, or one with no main text, yields an empty string, and an empty DataFrame stays empty.

    Rows are processed independently, with no truncation, deduplication or shuffle. Existing ``text`` and ``n_chars``
    columns are replaced; other columns pass through. The model is serialised with the tasks, and its size depends
    on the training data, not on ``pages``.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        texts = [
            main_text(source.decode(errors="replace"), model)
            for source in sources.to_pylist()
        ]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(text_bytes("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(source: str, model: Extractor) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    labels = model.chain.decode(build_observations(page, model.names))
    return "\n".join([block.text for block, label in zip(page.blocks, labels) if label])
