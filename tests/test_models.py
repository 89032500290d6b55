import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from shoplake.models.categories import CategoryModel
from shoplake.models.price import PriceLimits
from shoplake.plans.learning import categories, prices
from shoplake.schemas import PRODUCTS
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows


def is_new(product):
    return product.created_at is not None and product.created_at.year >= 2025


def split(product, is_labelled):
    return "unlabelled" if not is_labelled else "test" if is_new(product) else "train"


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def test_predicts_positive_price_for_every_product(spark, shop):
    rows = prices.train_price_model(spark, shop.path).collect()
    expected = [
        (row.id, split(row, (row.price or 0) > 0), row.price)
        for row in shop.rows("products")
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < row.predicted_price < math.inf for row in rows)


def test_price_model_beats_category_median_baseline_on_test_set(
    spark, sample, tmp_path
):
    predictions = dict(
        prices.train_price_model(spark, sample.path, tmp_path)
        .select("id", "predicted_price")
        .collect()
    )
    labelled = [
        row._replace(price=float(row.price))
        for row in sample.rows("products")
        if (row.price or 0) > 0
    ]
    train = [row for row in labelled if not is_new(row)]
    test = [row for row in labelled if is_new(row)]
    prices_by_category = group_by_key((row.category, row.price) for row in train)
    train_prices = [row.price for row in train]

    model_mae = mean(abs(predictions[row.id] - row.price) for row in test)
    baseline_mae = mean(
        abs(median(prices_by_category.get(row.category, train_prices)) - row.price)
        for row in test
    )
    assert model_mae < baseline_mae
    assert_same_rows(
        OutputFolder(spark, tmp_path).read("test_errors"),
        [(len(test), model_mae, baseline_mae)],
    )


def test_holdout_labels_do_not_leak_into_training(spark, odd, make_shop):
    def write_modified_holdout(**overrides):
        products = [
            row._replace(**overrides) if is_new(row) else row
            for row in odd.rows("products")
        ]
        return make_shop(products=products, categories=odd.rows("categories")).path

    for job, modified_path, column in (
        (
            prices.train_price_model,
            write_modified_holdout(price=Decimal(77)),
            "predicted_price",
        ),
        (
            categories.predict_product_categories,
            write_modified_holdout(category="Hogar"),
            "predicted_category",
        ),
    ):
        assert_same_rows(
            job(spark, modified_path).select("id", column),
            job(spark, odd.path).select("id", column),
        )


@pytest.mark.parametrize(("price", "category"), [(None, None), (Decimal(5), "x")])
def test_models_handle_zero_or_one_training_example(spark, make_shop, price, category):
    shop = make_shop(
        products=[(1, "?", category, price), (2, "b")], categories=[(1, "x")]
    )
    assert [
        row[-1] for row in prices.train_price_model(spark, shop.path).collect()
    ] == [price, price]
    assert [
        row[-1]
        for row in categories.predict_product_categories(spark, shop.path).collect()
    ] == [category] * 2


def test_valid_requests_get_plausible_prices(spark, shop, make_shop, tmp_path):
    rows = prices.score_requests_with_model(spark, shop.path, tmp_path).collect()

    requests = [
        (row, *brute_force.parse_request(row.body))
        for row in shop.rows("price_requests")
    ]
    valid = [
        (row[0], *features, (row[1].month + 2) // 3)
        for row, status, *features in requests
        if status == "ok"
    ]
    assert_same_rows([row[:4] for row in rows], valid)
    assert all(0 < row.predicted_price < math.inf for row in rows)
    prices_by_category = group_by_key(
        (row.category, float(row.price))
        for row in shop.rows("products")
        if (row.price or 0) > 0
    )
    for category, predictions in group_by_key(
        (row.category, row.predicted_price) for row in rows
    ).items():
        if category in prices_by_category:
            p10, p90 = np.percentile(prices_by_category[category], [10, 90])
            assert p10 <= median(predictions) <= p90

    responses = OutputFolder(spark, tmp_path).read("responses").collect()
    expected_counts = {
        ("answered", "price-20250616-000000"): len(valid),
        ("refused", None): len(requests) - len(valid),
    }
    assert Counter((row.outcome, row.model_version) for row in responses) == Counter(
        expected_counts
    )
    shop_without_products = make_shop(price_requests=shop.rows("price_requests"))
    assert_same_rows(
        prices.score_with_saved_model(spark, shop_without_products.path, tmp_path), rows
    )


def test_predicts_category_from_training_labels_for_every_product(spark, shop):
    rows = categories.predict_product_categories(spark, shop.path).collect()
    valid_categories = {category.name for category in shop.rows("categories")}
    expected = [
        (row.id, split(row, row.category in valid_categories), row.category)
        for row in shop.rows("products")
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_category for row in rows} <= {
        row.category for row in rows if row.split == "train"
    }


def test_category_model_is_comparable_to_first_word_baseline_and_reloads(
    spark, sample, tmp_path
):
    rows = categories.predict_product_categories(spark, sample.path, tmp_path).collect()
    first_words = {
        product.id: product.name.split(" ")[0].lower()
        for product in sample.rows("products")
    }
    train, test = (
        [row for row in rows if row.split == name] for name in ("train", "test")
    )
    labels_by_word = group_by_key((first_words[row.id], row.category) for row in train)
    train_labels = [row.category for row in train]

    def predict_baseline(row):
        return Counter(
            sorted(labels_by_word.get(first_words[row.id], train_labels))
        ).most_common(1)[0][0]

    model_accuracy = mean(float(row.predicted_category == row.category) for row in test)
    baseline_accuracy = mean(
        float(predict_baseline(row) == row.category) for row in test
    )
    assert model_accuracy >= baseline_accuracy - 0.05
    output = OutputFolder(spark, tmp_path)
    assert_same_rows(
        output.read("test_accuracy"), [(len(test), model_accuracy, baseline_accuracy)]
    )
    rescored_df = CategoryModel.load(output).predict(
        read_table(spark, sample.path, PRODUCTS)
    )
    assert_same_rows(
        rescored_df.select("id", "predicted_category"),
        [(row.id, row.predicted_category) for row in rows],
    )


def monthly_counts(shop):
    query = "SELECT category, strftime(sold_at, '%Y-%m') FROM shop_sales JOIN products p ON p.id = product_id"
    return Counter(shop.sql(query).fetchall())


def test_forecast_covers_every_category(spark, shop):
    rows = categories.forecast_category_sales(spark, shop.path).collect()
    counts = monthly_counts(shop)
    expected = []
    for _, name, *_ in shop.rows("categories"):
        expected += [
            (name, "backtest", month, counts[name, month])
            for month in ("2025-03", "2025-04", "2025-05")
        ]
        expected += [
            (name, "forecast", month, None)
            for month in ("2025-06", "2025-07", "2025-08")
        ]
    assert_same_rows([row[:4] for row in rows], expected)
    categories_with_sales = {category for category, _ in counts}
    assert all(0 <= row.predicted_sales < math.inf for row in rows)
    assert all(
        row.predicted_sales == 0
        for row in rows
        if row.category not in categories_with_sales
    )


def test_forecast_beats_prior_year_mean_without_data_leakage(
    spark, sample, make_shop, tmp_path
):
    backtest = (
        categories.forecast_category_sales(spark, sample.path, tmp_path)
        .filter("run = 'backtest'")
        .collect()
    )
    prior_year_sales = Counter()
    for (category, month), count in monthly_counts(sample).items():
        prior_year_sales[category] += count * ("2024-03" <= (month or "") <= "2025-02")

    model_error = sum(abs(row.predicted_sales - row.actual_sales) for row in backtest)
    baseline_error = sum(
        abs(prior_year_sales[row.category] / 12 - row.actual_sales) for row in backtest
    )
    assert model_error < baseline_error
    assert_same_rows(
        OutputFolder(spark, tmp_path).read("backtest_errors").drop("actual_sales"),
        [(model_error, baseline_error)],
    )

    train_sales = [
        sale
        for sale in sample.rows("shop_sales")
        if sale.sold_at and sale.sold_at < datetime(2025, 3, 1)
    ]
    truncated_shop = make_shop(
        shop_sales=train_sales,
        products=sample.rows("products"),
        categories=sample.rows("categories"),
    )
    truncated_backtest = (
        categories.forecast_category_sales(spark, truncated_shop.path)
        .filter("run = 'backtest'")
        .drop("actual_sales")
    )
    assert_same_rows(
        truncated_backtest, [(*row[:3], row.predicted_sales) for row in backtest]
    )


def test_forecast_uses_recent_sales_when_history_is_short(spark, make_shop):
    sales = [
        {
            "id": id,
            "product_id": 1,
            "quantity": 1,
            "sold_at": datetime(2025, 4 + id % 2, 1),
        }
        for id in range(10)
    ]
    shop = make_shop(shop_sales=sales, products=[(1, "a", "x")], categories=[(1, "x")])
    forecasts = (
        categories.forecast_category_sales(spark, shop.path)
        .select("run", "predicted_sales")
        .distinct()
    )
    assert_same_rows(forecasts, [("backtest", 0.0), ("forecast", 5.0)])


def test_rare_tokens_determine_category_in_large_catalogue(spark, make_shop):
    created_dates = [None] * 4 + [datetime(2025, 2, 1)]
    products = [
        (
            id,
            f"w{id // 5} for home",
            f"c{id // 5 % 4}",
            None,
            1,
            "",
            created_dates[id % 5],
        )
        for id in range(200_000)
    ]
    shop = make_shop(products=products, categories=[(id, f"c{id}") for id in range(4)])
    assert (
        categories.predict_product_categories(spark, shop.path)
        .filter("predicted_category != category")
        .isEmpty()
    )


@pytest.mark.parametrize("first_month", [(2024, 3), (2024, 1), (2023, 9), (2023, 1)])
def test_forecast_is_robust_to_history_length_and_outlier_dates(
    spark, sample, make_shop, tmp_path, first_month
):
    sales = [
        sale
        for sale in sample.rows("shop_sales")
        if sale.sold_at and sale.sold_at >= datetime(*first_month, 1)
    ]
    shop = make_shop(
        shop_sales=sales,
        products=sample.rows("products"),
        categories=sample.rows("categories"),
    )

    def run_backtest():
        categories.forecast_category_sales(spark, shop.path, tmp_path)
        return OutputFolder(spark, tmp_path).read("backtest_errors").first()

    initial_errors = run_backtest()
    assert initial_errors.model_error <= initial_errors.baseline_error
    shop.deliver(
        "shop_sales",
        [(-year, 1, 1, None, None, datetime(year, 4, 1)) for year in (2020, 2023)],
    )
    assert run_backtest().model_error == pytest.approx(
        initial_errors.model_error, rel=0.01
    )


# Each scenario maps a month index (0 = January 2023) to a sales count.
HISTORIES = {
    "growth that has ended": lambda month: (
        800 if month < 12 else 1000 + 10 * (month % 3)
    ),
    "one promotion": lambda month: 1500 if month == 15 else 1000,
    "one promotion in a season": lambda month: 1000
    + 900 * (month % 12 == 11)
    + 500 * (month == 15),
    "a season after growth has ended": lambda month: (700 if month < 12 else 1000)
    * (1 + (month % 12 == 11)),
    "steady growth": lambda month: 500 + 20 * month,
}


@pytest.mark.parametrize("history", HISTORIES)
def test_forecast_extrapolates_only_patterns_present_in_both_years(
    spark, make_shop, tmp_path, history
):
    months = [month for month in range(29) for _ in range(HISTORIES[history](month))]
    sales = [
        (id, 1, 1, None, None, datetime(2023 + month // 12, month % 12 + 1, 1))
        for id, month in enumerate(months)
    ]
    shop = make_shop(shop_sales=sales, products=[(1, "a", "x")], categories=[(1, "x")])
    categories.forecast_category_sales(spark, shop.path, tmp_path)
    errors = OutputFolder(spark, tmp_path).read("backtest_errors").first()
    assert errors.model_error <= errors.baseline_error * (
        0.3 if history == "steady growth" else 1
    )


def test_price_model_clipping_can_be_disabled(spark, make_shop):
    shop = make_shop(
        products=[(id, "p", "x", Decimal(2**id), 1000 * id) for id in range(12)]
    )
    no_limits = PriceLimits(math.inf, math.inf, within_quartiles=False)
    clipped_df, unclipped_df = (
        prices.train_price_model(spark, shop.path, **options)
        for options in ({}, {"limits": no_limits})
    )
    assert (
        max(row[-1] for row in clipped_df.collect())
        < 512
        < 1500
        < max(row[-1] for row in unclipped_df.collect())
    )
