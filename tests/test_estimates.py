"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from stampbook.plans.estimates.distributions import (
    approx_amount_quantiles,
    approx_heavy_keys,
)
from stampbook.plans.estimates.reach import approx_active_cards, approx_rolling_reach
from stampbook.plans.merchants.audiences import similar_outlets
from tests.comparison import query_rows


@pytest.fixture(scope="module", params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bought(data_dir):
    columns = (
        "card, partner_id, outlet_id, partition_dt AS day, total_txn_value AS amount"
    )
    return query_rows(data_dir, f"SELECT {columns} FROM sited_purchases")


def assert_close_counts(estimates: dict, expected: dict) -> None:
    assert estimates.keys() == expected.keys()
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_active_cards(spark, data_dir, bought):
    cards = defaultdict(list)
    for row in bought:
        if row["card"] is not None:
            partner = row["partner_id"]
            week = row["day"] - timedelta(row["day"].weekday())
            cards["partner_week", partner, week].append(row["card"])
            cards["partner", partner, None].append(row["card"])
            cards["week", None, week].append(row["card"])
            cards["total", None, None].append(row["card"])
    actual = approx_active_cards(spark, data_dir).collect()
    assert {row[:3]: row.purchases for row in actual} == {
        key: len(cards[key]) for key in cards
    }
    expected = {key: len(set(cards[key])) for key in cards}
    assert_close_counts({row[:3]: row.cards for row in actual}, expected)


def test_rolling_reach(spark, data_dir, bought):
    daily_cards = defaultdict(lambda: defaultdict(set))
    for row in bought:
        if row["card"] is not None and row["partner_id"] is not None:
            daily_cards[row["partner_id"]][row["day"]].add(row["card"])
    actual = approx_rolling_reach(spark, data_dir).collect()
    for window_days in (7, 30):
        expected = {
            (partner, day): len(
                set().union(*[cards[day - timedelta(n)] for n in range(window_days)])
            )
            for partner, cards in daily_cards.items()
            for day in [date(2024, 7, 30) + timedelta(n) for n in range(68)]
        }
        estimates = {row[:2]: row[f"cards_{window_days}d"] for row in actual}
        assert_close_counts(estimates, expected)
        assert all(estimates[key] == 0 for key in expected if expected[key] == 0)


def test_amount_quantiles(spark, data_dir, bought):
    amounts_by_partner = defaultdict(list)
    for row in bought:
        if row["amount"] is not None:
            amounts_by_partner[row["partner_id"]].append(row["amount"])
    actual = approx_amount_quantiles(spark, data_dir).collect()
    assert {row.partner_id for row in actual} == set(amounts_by_partner)
    for row in actual:
        amounts = sorted(amounts_by_partner[row.partner_id])
        assert (row.purchases, row.at_least_30) == (
            len(amounts),
            sum(a >= 30 for a in amounts),
        )
        for percentile in (25, 50, 90, 99):
            min_rank = bisect_left(amounts, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(amounts, row[f"p{percentile}"])
            tolerance = 0.005 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_keys(spark, data_dir):
    actual = approx_heavy_keys(spark, data_dir).collect()
    queries = {
        "card": "SELECT card::VARCHAR AS key FROM txn_rows",
        "terminal": "SELECT terminal AS key FROM txn_rows",
        "product": "SELECT product_code::VARCHAR AS key FROM basket_lines",
    }
    for kind, query in queries.items():
        expected = Counter(
            row["key"] for row in query_rows(data_dir, query) if row["key"] is not None
        )
        total_rows = expected.total()
        heavy_hitters = {row.key_text: row for row in actual if row.kind == kind}
        assert heavy_hitters.keys() >= {
            key for key, count in expected.items() if count >= 0.005 * total_rows
        }
        for key, row in heavy_hitters.items():
            assert row.total_rows == total_rows and expected[key] >= 0.004 * total_rows
            assert abs(row.row_count - expected[key]) <= 0.001 * total_rows


def test_similar_outlets(spark, data_dir, bought):
    audiences = defaultdict(set)
    for row in bought:
        if row["card"] is not None and row["outlet_id"] is not None:
            audiences[row["outlet_id"]].add(row["card"])
    exact_jaccard = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(sorted(audiences), 2)
    }
    actual = {row[:2]: row for row in similar_outlets(spark, data_dir).collect()}
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.2
    }
    assert similar_pairs and len(similar_pairs & actual.keys()) >= 0.97 * len(
        similar_pairs
    )
    for (a, b), row in actual.items():
        assert (row.cards_a, row.cards_b) == (len(audiences[a]), len(audiences[b]))
        assert row.similarity == pytest.approx(exact_jaccard[a, b], abs=0.03)
