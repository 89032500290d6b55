"""Market basket analysis: find products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup, many_to_many_join
from shoplake.operators.ranking import number_rows
from shoplake.runtime import checkpoint, checkpoint_with_count, checkpoint_with_metrics

PURCHASE_KEY = ["customer_email", "sold_at"]
PAIR_KEY = ["product_a", "product_b"]

# Baskets with up to this many rows are exploded into all their product pairs.
MAX_EXPANDED_BASKET_SIZE = 200


def products_bought_together(
    sales: DataFrame, max_expanded: int = MAX_EXPANDED_BASKET_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their support counts and lift.

    A basket (purchase) is all sales with the same customer and timestamp. Baskets of every size are included:
    ``max_expanded`` affects only performance, not the result.
    """
    valid_sales = sales.dropna(subset=["product_id", "sold_at"])
    valid_sales = valid_sales.filter(
        (F.col("quantity") > 0) & (F.col("customer_email") != "")
    )
    large_baskets, n_large = _find_large_purchases(valid_sales, max_expanded)
    small_basket_sales = (
        lookup(valid_sales, large_baskets, PURCHASE_KEY, "left_anti")
        if n_large
        else valid_sales
    )
    basket = F.sort_array(F.collect_set("product_id")).alias("products")
    baskets, n_small = checkpoint_with_count(
        small_basket_sales.repartition(*PURCHASE_KEY)
        .groupBy(*PURCHASE_KEY)
        .agg(basket)
        .select("products")
    )
    pairs = _count_pairs(baskets)
    items = baskets.select(F.explode("products").alias("product_id"))
    if n_large:
        basket_ids = number_rows(large_baskets, ["count", *PURCHASE_KEY], "purchase")
        by_product = lookup(
            valid_sales.select(*PURCHASE_KEY, "product_id"), basket_ids, PURCHASE_KEY
        ).groupBy("product_id")
        inverted_index = checkpoint(
            by_product.agg(F.sort_array(F.collect_set("purchase")).alias("purchases"))
        )
        pairs = _add_large_basket_counts(pairs, inverted_index)
        items = items.union(
            inverted_index.withColumn("purchase", F.explode("purchases")).select(
                "product_id"
            )
        )

    pairs = checkpoint(pairs.filter(F.col("n_both") >= 2))
    support = items.groupBy("product_id").count()
    pairs = lookup(pairs, support.toDF("product_a", "n_a"), "product_a")
    pairs = lookup(pairs, support.toDF("product_b", "n_b"), "product_b")
    lift = (
        F.col("n_both").cast("double")
        * (n_small + n_large)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select(
        "product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def _find_large_purchases(sales: DataFrame, threshold: int) -> tuple[DataFrame, int]:
    """Return the baskets that are too large to explode into pairs, and their count.

    The size threshold doubles until it is at least the number of large baskets, which bounds each product's posting
    list. The returned count is 0 if exploding every basket is cheaper than handling the large ones separately.
    """
    large_baskets = (
        sales.groupBy(*PURCHASE_KEY).count().filter(F.col("count") > threshold)
    )
    large_baskets, metrics = checkpoint_with_metrics(
        large_baskets, n_large=F.count("*"), n_pairs=F.sum(F.col("count") ** 2 / 2)
    )
    n_large = metrics["n_large"] if (metrics["n_pairs"] or 0) > 2 * threshold**3 else 0
    while n_large > threshold:
        threshold *= 2
        large_baskets, n_large = checkpoint_with_count(
            large_baskets.filter(F.col("count") > threshold)
        )
    return large_baskets, n_large


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair. The ``products`` arrays must be sorted and of bounded size."""
    remaining_products = F.slice("products", F.col("place") + 2, F.size("products"))
    return (
        baskets.select("products", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(remaining_products).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_both"))
    )


def _add_large_basket_counts(pairs: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Add large-basket co-occurrences to the pair counts from small baskets.

    ``inverted_index`` lists each product's large baskets in ``purchases``, smallest first. A frequent pair either
    occurs in a small basket, in which case an index lookup completes its count, or in at least two large baskets.
    """
    for product_col in PAIR_KEY:
        pairs = lookup(
            pairs,
            inverted_index.toDF(product_col, f"of_{product_col}"),
            product_col,
            "left",
            PAIR_KEY,
        )
    n_both_large = F.coalesce(
        F.array_size(F.array_intersect("of_product_a", "of_product_b")), F.lit(0)
    )
    updated_pairs = pairs.select(
        *PAIR_KEY, (F.col("n_both") + n_both_large).alias("n_both")
    )
    return (
        updated_pairs.union(_find_frequent_pairs(inverted_index))
        .groupBy(*PAIR_KEY)
        .agg(F.max("n_both").alias("n_both"))
    )


def _find_frequent_pairs(inverted_index: DataFrame) -> DataFrame:
    """Return one row per product pair that shares at least two ``purchases``, with its co-occurrence count.

    Products with identical posting lists are grouped and only the groups are compared, which never costs more than
    exploding the baskets. Candidates come from prefix filtering: two groups that share two baskets must share one
    that is not the largest basket of either group.
    """
    frequent_items = inverted_index.filter(F.size("purchases") >= 2)
    groups = checkpoint(
        frequent_items.groupBy("purchases").agg(F.min("product_id").alias("group"))
    )
    members = checkpoint(
        lookup(frequent_items, groups, "purchases").select("group", "product_id")
    )
    prefixes = groups.select(
        "group", F.explode(F.slice("purchases", 1, F.size("purchases") - 1))
    )
    candidates = many_to_many_join(
        prefixes.toDF("a", "purchase"), prefixes.toDF("b", "purchase"), "purchase"
    )
    candidates = candidates.filter(F.col("a") <= F.col("b")).select("a", "b").distinct()
    for side in ("a", "b"):
        candidates = lookup(
            candidates, groups.toDF(f"of_{side}", side), side, spread_by=["a", "b"]
        )
    overlaps = candidates.select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("n_both")
    )

    left_expanded = many_to_many_join(
        members.toDF("a", "product_a"),
        checkpoint(overlaps.filter(F.col("n_both") >= 2)),
        "a",
    )
    pairs = many_to_many_join(
        checkpoint(left_expanded), members.toDF("b", "product_b"), "b"
    )
    is_canonical_pair = (F.col("a") != F.col("b")) | (
        F.col("product_a") < F.col("product_b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least(*PAIR_KEY), F.greatest(*PAIR_KEY), "n_both"
    )
