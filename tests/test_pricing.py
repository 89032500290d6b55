import json

from shoplake.clock import RUN_TIME
from shoplake.plans.pricing import estimates
from tests import brute_force
from tests.support import assert_same_rows


def test_validation_returns_status_and_features(spark, shop):
    expected = [
        (row.request_id, *brute_force.parse_request(row.body))
        for row in shop.rows("price_requests")
    ]
    assert_same_rows(estimates.validate_price_requests(spark, shop.path), expected)


def test_every_request_gets_a_response(spark, shop):
    responses = [
        (row.request_id, row.body, *brute_force.expected_response(row.body))
        for row in shop.rows("price_requests")
    ]
    expected = [
        (*response, RUN_TIME if response[2] == "ok" else None) for response in responses
    ]
    assert_same_rows(estimates.score_price_requests(spark, shop.path), expected)


def test_responses_are_nested_json_partitioned_by_outcome(spark, make_shop, tmp_path):
    body = '{"categoria": "Gaming", "stock": 5}'
    shop = make_shop(price_requests=[(1, RUN_TIME, body), (2, RUN_TIME, "{}")])
    estimates.score_price_requests(spark, shop.path, tmp_path)

    (scored,), (rejected,) = (
        [
            json.loads(part.read_text())
            for part in tmp_path.rglob(f"outcome={outcome}/*.json")
        ]
        for outcome in ("answered", "refused")
    )
    factors = {"base_price": 150, "stock_factor": 0.95}
    assert scored["prediction"] == {
        "predicted_price": 292.5,
        "confidence": 0.85,
        "factors": factors,
    }
    assert (scored["body"], rejected["status"], rejected["prediction"]) == (
        body,
        "empty",
        None,
    )


def test_pathological_request_bodies_do_not_fail_job(spark, make_shop):
    # Synthetic inputs to stress-test the JSON parser.
    values = [
        "[" * 900 + "]" * 900,
        '{"a":' * 900 + "1" + "}" * 900,
        "[" * 100_000,
        "9" * 5000,
    ]
    values += ["-1e400", "1e99999999999", '"\\ud800"', '"\x00"', f'"{"x" * 1_000_000}"']
    bodies = [f'{{"categoria": {value}, "stock": {value}}}' for value in values]
    shop = make_shop(
        price_requests=[(id, RUN_TIME, body) for id, body in enumerate(bodies)]
    )
    assert_same_rows(
        estimates.score_price_requests(spark, shop.path).select("request_id", "body"),
        enumerate(bodies),
    )


def test_json_parser_limits_nesting_depth_but_not_token_length(spark, make_shop):
    # Synthetic inputs to stress-test the JSON parser.
    statuses = {
        f'"stock": {"9" * 1200}': "ok",
        f'"{"k" * 60_000}": "{"v" * 60_000}", "\\n{"é" * 60_000}" : 1': "ok",
        f'"{"k" * 60_000}": 1, "stock": null': "bad_stock",
        f'"{"k" * 60_000}\\x": 1': "malformed",
        f'"other": {"[" * 999}{"]" * 999}': "ok",
        f'"other": {"[" * 1000}{"]" * 1000}': "malformed",
    }
    shop = make_shop(
        price_requests=[
            (id, RUN_TIME, f'{{"categoria": 1, {rest}}}')
            for id, rest in enumerate(statuses)
        ]
    )
    result_df = estimates.score_price_requests(spark, shop.path).select(
        "request_id", "status"
    )
    assert_same_rows(result_df, enumerate(statuses.values()))
