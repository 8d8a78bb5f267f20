"""Test the reversal audit, reward clawbacks and the clearing of redeemed points."""

from datetime import date, datetime

from stampbook.plans.campaign.ledger import reward_clawback
from stampbook.plans.fraud.reversals import reversal_audit
from stampbook.plans.points import clearing
from tests.comparison import assert_same_rows
from tests.tables import make_member_tables, make_merchant_tables, purchase


def make_reversal(transaction_id, amount, **columns):
    return purchase(
        transaction_id, tx_type_code=" 2", total_txn_value=-amount, **columns
    )


def make_reversal_link(reversal_id, purchase_id, hour=None):
    recorded_at = hour and datetime(2024, 10, 6, hour)
    return {
        "reversal_id": reversal_id,
        "purchase_id": purchase_id,
        "recorded_at": recorded_at,
    }


def test_reversal_audit_assigns_first_matching_status(spark, warehouse):
    amounts = {10: 0.1, 11: 0.2, 12: 0.01, 14: 1.0, 15: 1.0, 16: 1.0}
    txn = [purchase(1, total_txn_value=0.3), make_reversal(13, 5.0, card_no="8")]
    txn += [make_reversal(*item) for item in amounts.items()]
    links = [make_reversal_link(n, 1, 2) for n in (10, 11, 12, 13)] + [
        make_reversal_link(15, 99),
        make_reversal_link(16, 10),
    ]
    links += [
        make_reversal_link(10, 99, 1),
        make_reversal_link(10, 99),
        make_reversal_link(10, None, 3),
        make_reversal_link(14, None),
    ]
    result_df = reversal_audit(spark, warehouse(txn=txn * 2, reversal_links=links * 2))
    expected = [
        (10, 0.1, "ok"),
        (11, 0.3, "ok"),
        (12, 0.31, "excess"),
        (13, 5.31, "other_card"),
    ]
    expected += [
        (14, None, "unlinked"),
        (15, None, "unknown"),
        (16, None, "not_purchase"),
    ]
    assert_same_rows(
        result_df.select("reversal_id", "reversed_so_far", "status"), expected
    )


def test_reward_is_withdrawn_only_when_net_amount_is_below_minimum(spark, warehouse):
    txn = [purchase(1), purchase(2), purchase(3, card_no="8"), make_reversal(10, 20.0)]
    txn += [
        make_reversal(11, 50.0),
        make_reversal(12, 20.01),
        make_reversal(13, 5.0, day=date(2024, 10, 6)),
    ]
    links = [
        make_reversal_link(10, 1),
        make_reversal_link(11, 2),
        make_reversal_link(12, 3),
        make_reversal_link(13, 1),
    ]
    result_df = reward_clawback(
        spark, warehouse(txn=txn, reversal_links=links, **make_member_tables(7, 8))
    )
    expected = [(7, 1, 30.0, False), (8, 1, 29.99, True)]
    assert_same_rows(
        result_df.select("card_no", "reversals", "net_amount", "withdraw"), expected
    )


def test_points_are_cleared_in_fifo_order_across_slices(
    spark, warehouse, large_scale, monkeypatch
):
    monkeypatch.setattr(clearing, "SLICE_POINTS", 4)
    entries = [
        ("T1", "0", 10),
        ("T1", "7", -3),
        ("T1", "1", -9),
        ("X", "0", 5),
        ("X", "1", -7),
    ]
    txn = [
        purchase(
            n, terminal_id=terminal, tx_type_code=code, std_points_value=float(points)
        )
        for n, (terminal, code, points) in enumerate(entries)
    ]
    result_df = clearing.points_clearing(
        spark, warehouse(txn=txn * 2, **make_merchant_tables())
    )
    expected = [
        (1, 1, True, 7),
        (None, 1, True, 2),
        (None, None, True, 3),
        (None, None, False, 4),
    ]
    assert_same_rows(
        result_df, [(date(2024, 10, 1), *row[:3], float(row[3]), 1) for row in expected]
    )
