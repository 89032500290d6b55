"""Incrementally maintain the sales report's partial aggregates as sales arrive and products change category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import buyer_sets
from shoplake.operators.buyer_sets import EMAIL_COLUMN
from shoplake.operators.joins import lookup
from shoplake.operators.merging import filter_new_rows, filter_by_keys
from shoplake.operators.ranking import number_rows
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_count,
    run_in_parallel,
    checkpoint_with_metrics,
)
from shoplake.sources.output import OutputFolder

# Table names: partial aggregates, surrogate keys for buyer emails, and product categories as of the last refresh.
PARTIALS = "partial_summaries"
BUYERS = "buyer_numbers"
COUNTED_AS = "product_categories"
SALE_WATERMARK_KEY = "last_summarised_sale"


def refresh_summary(
    output: OutputFolder, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Refresh the partial aggregates in ``output`` in one commit and return them. Both inputs must be full tables.

    Sale ids increase monotonically, so aggregates for sales above the watermark are appended. A buyer cannot be
    removed from a bitmap, so any category that lost a product is fully recomputed; other categories are not.
    """
    catalogue = products.select("id", "category")
    watermark = output.notes.get(SALE_WATERMARK_KEY)
    pending_sales, stale_categories, n_stale = sales, None, 0
    if watermark is not None:
        stale_categories, n_stale = checkpoint_with_count(
            output.read(COUNTED_AS).subtract(catalogue).select("category").distinct()
        )
        affected_products = catalogue.subtract(output.read(COUNTED_AS)).union(
            filter_by_keys(catalogue, stale_categories, ["category"])
        )
        pending_sales = sales.filter(F.col("id") > watermark).unionByName(
            _filter_sales_by_products(
                affected_products, sales.filter(F.col("id") <= watermark)
            )
        )

    buyer_totals, new_watermark = run_in_parallel(
        output.spark,
        lambda: checkpoint(
            buyer_sets.aggregate_sales_by_buyer(pending_sales, catalogue)
        ),
        lambda: pending_sales.agg(
            F.greatest(F.max("id"), F.lit(watermark).cast("bigint"))
        ).first()[0],
    )
    emails = buyer_totals.select(EMAIL_COLUMN).dropna().distinct()
    existing_buyers = (
        output.read(BUYERS)
        if BUYERS in output
        else emails.limit(0).withColumn("buyer", F.lit(0).cast("bigint"))
    )
    new_buyers = number_rows(
        filter_new_rows(existing_buyers, emails, EMAIL_COLUMN),
        [],
        "buyer",
        start=output.count(BUYERS) + 1,
    )
    partials = buyer_sets.build_partial_aggregates(
        buyer_totals, existing_buyers.unionByName(new_buyers)
    )

    with output.transaction() as txn:
        if n_stale:
            valid_partials = filter_by_keys(
                output.read(PARTIALS), stale_categories, ["category"], "left_anti"
            )
            txn.replace(
                PARTIALS,
                buyer_sets.merge_partials(
                    valid_partials.unionByName(partials), ["category", "month"]
                ),
            )
        else:
            txn.append(PARTIALS, partials)
        txn.append(BUYERS, new_buyers)
        txn.replace(COUNTED_AS, catalogue)
        txn.notes[SALE_WATERMARK_KEY] = new_watermark
    return output.read(PARTIALS)


def _filter_sales_by_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    product_ids, id_range = checkpoint_with_metrics(
        products.select("id").distinct(), low=F.min("id"), high=F.max("id")
    )
    # New products have the highest ids, so a range filter lets the scan skip older sales using min/max statistics.
    sales_in_range = sales.filter(
        F.col("product_id").between(id_range["low"], id_range["high"])
    )
    return lookup(
        sales_in_range,
        product_ids.toDF("product_id"),
        "product_id",
        "left_semi",
        ["id"],
    )
