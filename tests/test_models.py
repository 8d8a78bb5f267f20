"""Tests for model quality on held-out outcomes and for leakage of those outcomes."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stampbook.catalogue import discover_jobs
from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.definitions import load_facts_sql
from stampbook.plans.fraud.scoring import card_abuse_scoring
from stampbook.plans.models.demand import outlet_demand_forecast
from stampbook.plans.models.outlook import member_lapse_model, member_spend_forecast
from stampbook.plans.models.propensity import first_purchase_propensity
from stampbook.plans.models.recommendations import product_recommendations
from stampbook.plans.models.segments import member_segments
from stampbook.plans.models.uplift import campaign_uplift
from tests.comparison import assert_matches_sql, assert_same_rows, query_rows
from tests.odd_rows import generate_edge_case_tables
from tests.tables import make_member_tables, make_merchant_tables, purchase

MODEL_JOBS = [job for job in discover_jobs().values() if load_facts_sql(job)]


def compute_auc(pdf: pd.DataFrame) -> float:
    ranks = pdf.score.rank()[pdf.label == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(pdf) - len(ranks))


def compute_rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_facts_match_sql_and_predictions_are_finite_on_edge_cases(
    spark, odd_dir, large_scale, job
):
    result_df = job(spark, odd_dir)
    *fact_cols, prediction_col = result_df.columns
    assert (
        assert_matches_sql(result_df.select(fact_cols), odd_dir, load_facts_sql(job))
        > 0
    )
    predictions = result_df.select(prediction_col).toPandas().to_numpy()
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (member_lapse_model, date(2024, 9, 7), "label"),
        (member_spend_forecast, date(2024, 9, 7), "actual_spend"),
        (outlet_demand_forecast, date(2024, 9, 15), "actual"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, warehouse, job, cutoff, outcome
):
    tables = generate_edge_case_tables()
    txn_through_cutoff = [row for row in tables["txn"] if row["partition_dt"] <= cutoff]
    with_future_df = job(spark, warehouse(**tables))
    without_future_df = job(spark, warehouse(**tables | {"txn": txn_through_cutoff}))
    assert_same_rows(with_future_df.drop(outcome), without_future_df.drop(outcome))


def test_propensity_meets_auc_threshold_on_test_split(spark, large_sample_dir):
    pdf = first_purchase_propensity(spark, large_sample_dir).toPandas()
    assert compute_auc(pdf[pdf.split == "test"]) >= 0.8


def test_lapse_model_meets_auc_threshold_and_is_calibrated(spark, large_sample_dir):
    pdf = member_lapse_model(spark, large_sample_dir).toPandas()
    assert compute_auc(pdf) >= 0.75
    assert pdf.score.mean() == pytest.approx(pdf.label.mean(), abs=0.05)


def test_spend_forecast_beats_past_spend_baseline(spark, large_sample_dir):
    log_pdf = np.log1p(member_spend_forecast(spark, large_sample_dir).toPandas())
    rmse = compute_rmse(log_pdf.predicted_spend - log_pdf.actual_spend)
    assert rmse <= 0.9 * compute_rmse(log_pdf.past_spend - log_pdf.actual_spend)


def test_demand_forecast_beats_last_week_baseline(spark, large_sample_dir):
    pdf = outlet_demand_forecast(spark, large_sample_dir).toPandas()
    rmse = compute_rmse(pdf.predicted - pdf.actual)
    assert rmse <= 0.85 * compute_rmse(pdf.baseline - pdf.actual)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    pdf = member_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(pdf.purchases), np.log1p(pdf.mean_amount)
    features = [*log_features, pdf.online_share, pdf.recency_days]
    points = np.column_stack([(col - col.mean()) / col.std(ddof=0) for col in features])
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert ((points - centroids[pdf.segment]) ** 2).sum() <= 0.45 * (points**2).sum()


def get_purchased_products(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return each card's purchased products through the recommender's cutoff and after it."""
    query = """
        SELECT card, product_code, partition_dt > DATE '2024-09-21' AS is_later
        FROM purchases
        JOIN basket_lines USING (transaction_id)
        WHERE card IS NOT NULL AND product_code IS NOT NULL
    """
    products_by_period = defaultdict(set), defaultdict(set)
    for row in query_rows(data_dir, query):
        products_by_period[row["is_later"]][row["card"]].add(row["product_code"])
    return products_by_period


def get_validated_recommendations(
    spark, data_dir: str, history: dict[int, set]
) -> dict[int, set]:
    rows_by_card = defaultdict(list)
    for row in product_recommendations(spark, data_dir).orderBy("position").collect():
        rows_by_card[row.card_no].append(row)
    assert rows_by_card.keys() <= history.keys()
    all_products = set().union(*history.values())
    recommendations = {
        card: {row.product_code for row in rows_by_card[card]} for card in history
    }
    for card, products in history.items():
        expected_count = min(5, len(all_products) - len(products))
        assert [row.position for row in rows_by_card[card]] == list(
            range(1, expected_count + 1)
        )
        assert len((recommendations[card] & all_products) - products) == expected_count
        assert rows_by_card[card] == sorted(
            rows_by_card[card], key=lambda row: -row.score
        )
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    history, holdout = get_purchased_products(large_sample_dir)
    recommendations = get_validated_recommendations(spark, large_sample_dir, history)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for card, products in history.items():
        candidates = [
            code for code in bestsellers[: len(products) + 5] if code not in products
        ]
        hits += not holdout[card].isdisjoint(recommendations[card])
        baseline_hits += not holdout[card].isdisjoint(candidates[:5])
    assert hits >= 1.1 * baseline_hits


def test_recommends_all_unpurchased_products_when_few_remain(
    spark, warehouse, large_scale
):
    txn = [purchase(card, date(2024, 9, 1), card_no=str(card)) for card in (1, 6, 8)]
    line_items = [
        {"transaction_id": card, "product_code": str(product)}
        for card in (1, 6, 8)
        for product in [*range(card), "N/A"]
    ]
    data_dir = warehouse(txn=txn, txn_detail=line_items)
    actual = get_validated_recommendations(
        spark, data_dir, get_purchased_products(data_dir)[0]
    )
    assert actual == {1: {1, 2, 3, 4, 5}, 6: {6, 7}, 8: set()}


def test_uplift_recovers_known_effect_despite_selection_bias(spark, warehouse):
    rng = random.Random(0)
    join_date = date(2024, 8, 1)
    tables = {"txn": [], "cards": [], "app_members": []}
    for card in range(2000):
        # Higher spenders are rewarded more often (selection bias). The true treatment effect is
        # a constant +20 on post-period spend.
        spend_level = rng.random()
        is_rewarded = rng.random() < 0.2 + 0.6 * spend_level
        post_spend = 100 + 200 * spend_level + 20 * is_rewarded + rng.gauss(0, 15)
        for period, amount in enumerate([40 * 4**spend_level, post_spend]):
            day = join_date + timedelta(10 * period)
            txn_row = purchase(
                2 * card + period, day, card_no=str(card), total_txn_value=amount
            )
            tables["txn"].append(txn_row)
        tables["cards"] += make_member_tables(
            card, day=join_date if is_rewarded else date(2020, 1, 1)
        )["cards"]
        tables["app_members"] += make_member_tables(card, day=join_date)["app_members"]
    total = campaign_uplift(spark, warehouse(**tables)).where("level = 'total'").first()
    assert total.rewarded_members + total.compared_members == 2000
    assert total.raw_difference > 50 and total.imbalance < 0.1
    assert 16 < total.uplift_low < 20 < total.uplift_high < 24


def test_uplift_counts_all_rewarded_members_on_edge_cases(spark, odd_dir):
    total = (
        campaign_uplift(spark, odd_dir, house_cards=()).where("level = 'total'").first()
    )
    rewarded_sql = (
        "SELECT DISTINCT card FROM qualifying WHERE partition_dt <= DATE '2024-09-07'"
    )
    assert total.rewarded_members == len(query_rows(odd_dir, rewarded_sql))


def test_injected_abuse_ranks_highest_with_expected_reason(spark, warehouse):
    txn = [
        purchase(card, card_no=str(card), std_points_value=50.0) for card in range(40)
    ]
    swipe_times = [datetime(2024, 10, 5, 8, minute) for minute in range(9)]
    txn += [
        purchase(100 + ts.minute, card_no="1", transaction_date=ts)
        for ts in swipe_times
    ]
    txn += [
        purchase(
            200, DEFAULT_RUN_DATE - timedelta(1), card_no="2", std_points_value=5000.0
        )
    ]
    cards = [{"card_no": str(card), "email": "shared@mail.example"} for card in (3, 4)]
    df = card_abuse_scoring(
        spark, warehouse(txn=txn, cards=cards, **make_merchant_tables())
    )
    flagged = [(1, 1, "swipes_in_an_hour"), (2, 1, "inflated_purchases")]
    flagged += [(3, 3, "linked_cards"), (4, 3, "linked_cards")]
    unflagged = [(card, 5, None) for card in (0, *range(5, 40))]
    assert_same_rows(df.select("card_no", "rank", "main_reason"), flagged + unflagged)


def test_abuse_ranks_match_score_order_on_edge_cases(spark, odd_dir, large_scale):
    pdf = card_abuse_scoring(spark, odd_dir).toPandas()
    assert pdf.card_no.is_unique
    assert (pdf["rank"] == pdf.score.rank(method="min", ascending=False)).all()
