"""Incrementally maintain a trigram index's posting lists as texts are inserted, updated and deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.fuzzy.postings import assign_shards, build_posting_lists
from shoplake.runtime import checkpoint, checkpoint_with_count
from shoplake.sources.output import Layout, OutputFolder, Transaction
from shoplake.sources.snapshots import checksum

LISTS, TEXTS = "posting_lists", "indexed_texts"

# Sort by trigram and use small row groups so that searches can skip most unrelated posting lists.
LAYOUT = Layout(
    sort_by=["gram", "shard", "size"],
    ranged=True,
    options={"parquet.block.row.count.limit": "256"},
)
# Searches read both the postings and the tombstones of deleted texts, so rebuild once they exceed this fraction.
MAX_DELETED_FRACTION = 0.25


def index_texts(output: OutputFolder, texts: DataFrame) -> None:
    """Sync the index in one commit with ``texts``, the full table of unique ``id`` values and their ``text``.

    Posting lists are appended for the changed rows. If a checksum shows that the only changes are inserts
    with higher ids, they are found without reading the stored texts.
    """
    texts = texts.select("id", "text").dropna()
    notes = output.notes
    table_checksum, last_id = texts.agg(checksum(texts), F.max("id")).first()
    if table_checksum == notes.get("checksum"):
        return
    with output.transaction() as txn:
        txn.notes.update(checksum=table_checksum, last_id=last_id)
        if notes.get("last_id") is None:
            _rebuild_index(txn, texts)
        elif (
            texts.filter(F.col("id") <= notes["last_id"])
            .agg(checksum(texts))
            .first()[0]
            == notes["checksum"]
        ):
            new_texts = assign_shards(texts.filter(F.col("id") > notes["last_id"]))
            txn.append(LISTS, build_posting_lists(new_texts, 1))
            txn.append(TEXTS, new_texts)
        else:
            _update_index_incrementally(txn, texts)


def _rebuild_index(txn: Transaction, texts: DataFrame) -> None:
    texts = assign_shards(texts)
    txn.replace(LISTS, build_posting_lists(texts, 1), layout=LAYOUT)
    txn.replace(TEXTS, texts)
    txn.notes["n_withdrawn"] = 0


def _update_index_incrementally(txn: Transaction, texts: DataFrame) -> None:
    indexed_texts = txn.output.read(TEXTS)
    stale_texts, n_stale = checkpoint_with_count(
        indexed_texts.join(texts, ["id", "text"], "left_anti")
    )
    n_deleted = txn.output.notes["n_withdrawn"] + n_stale
    if n_deleted > MAX_DELETED_FRACTION * txn.output.count(TEXTS):
        return _rebuild_index(txn, texts)
    new_texts = assign_shards(
        checkpoint(texts.join(indexed_texts, ["id", "text"], "left_anti"))
    )
    txn.append(
        LISTS,
        build_posting_lists(new_texts, 1).union(build_posting_lists(stale_texts, -1)),
    )
    txn.replace(
        TEXTS, indexed_texts.join(stale_texts, "id", "left_anti").union(new_texts)
    )
    txn.notes["n_withdrawn"] = n_deleted
