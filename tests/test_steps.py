"""Test individual steps on a small synthetic dataset against hand-computed results."""

from datetime import date, datetime

import pytest

from stampbook.catalogue import discover_jobs
from stampbook.defaults import DEFAULT_RUN_DATE
from tests.comparison import assert_same_rows
from tests.tables import (
    make_member_tables,
    make_merchant_tables,
    purchase,
    write_warehouse,
)

EVE, JULY = date(2024, 10, 4), date(2024, 7, 1)
BATCH_PREFIX = "txn/type=issue/year=2024/month=10/day=5/"

# Maps each step name to the columns or expressions to select and the expected rows.
EXPECTED = {
    "partition_range_scan": ("transaction_id", [1, 1, 2, 3, 4]),
    "snapshot_scan": ("mobile", ["1", "2", None]),
    "strip_whitespace": ("card_no", ["07", "07", "7", "x", "7", "7"]),
    "strip_all_strings": ("first_name", [None, "A, B", None]),
    "remove_delimiters": ("first_name", [None, " A B\t", None]),
    "strict_cast": ("card_no", [7] * 5),
    "code_to_text": ("category_code", ["12", "12", ""]),
    "truncate_to_day": ("loaded_same_day", [True, False, True, True, True]),
    "day_difference": ("delay_days", [0, 1, 0, 0, 0]),
    "shift_dates": ("opens_on, closes_on", [(date(2024, 9, 29), date(2024, 10, 31))]),
    "filter_code_in": ("transaction_id", [1, 1, 2, 3, 2_000_005]),
    "join_normalized_key": (
        "card_no, latest_issue, latest_signup",
        [*[(7, DEFAULT_RUN_DATE, datetime(2024, 10, 1, 9))] * 3, (None, None, None)],
    ),
    "filter_thresholds": ("transaction_id", [1, 2]),
    "filter_day_window": ("transaction_id, day_diff", [(1, 3), (2, 3)]),
    "first_purchase_per_card": ("transaction_id", [1]),
    "filter_run_day": ("transaction_id", []),
    "coalesce_columns": ("card_no, mobile", [(7, None), (7, ""), (None, "1")]),
    "filter_any_present": ("card_no", [7, 7, 7]),
    "label_identity_type": ("user_type", ["email", "mobile", "", "mobile"]),
    "drop_invalid_keys": ("group_code, line_count", [(12, 2), (12, 2)]),
    "filter_not_in": ("terminal_id, purchases", [("T1", 3)]),
    "flatten_hierarchy": (
        "terminal_id, outlet_id, partner_id",
        [("T1", 10, 1), ("VIRT01", 10, 1)],
    ),
    "join_outlet_locations": ("outlet_id, terminal_id", [(10, "T1"), (11, None)]),
    "filter_key_range": ("range_no", [0, 0, 0, 2]),
    "skip_empty_batch": (
        "partition_dt, purchases",
        [(EVE, 1), (DEFAULT_RUN_DATE, 2), (JULY, 1)],
    ),
    "project_columns": ("card_no", [7, 7, 7, None, 7]),
    "distinct_headers": ("card_no", [7, 7, None, 7]),
    "rename_columns": ("terminalId", ["T1", "T1", "VIRT01", "T1"]),
    "constant_column": ("type", ["issue"] * 4),
    "join_header_detail": ("value", ["2.5", " 1", "junk", None, None]),
    "join_lookups": (
        "copies, contact_matches, outlet_matches, group_matches",
        [(2, 2, 1, 4), (1, 2, 1, 0), (1, 0, 0, 0), (1, 2, 1, 0)],
    ),
    "group_max": ("card_no, id, type", [(7, "a@b.example", "email")]),
    "fill_defaults": ("amount, productCode", [(2.5, 0), (1.0, 0), (0.0, 0)]),
    "collect_line_items": ("amount", [[1.0, 2.5], [0.0]]),
    "build_item_array": ("items.amount", [[1.0, 1.0, 2.5, 2.5], [0.0]]),
    "join_aggregates_back": ("size(products)", [16, 2, 1, 2]),
    "build_structs": ("user.type", ["email", "email", "", "email"]),
    "encode_json": ("min(user)", ['{"id":"","type":""}']),
    "escape_json_quotes": ("min(gateway)", [r"{\"id\":1,\"transactionId\":\"1\"}"]),
    "coerce_numeric": ("sum(number), sum(line_count)", [(3.5, 9)]),
    "parse_partition_path": ("day, file_name", [(DEFAULT_RUN_DATE, "3.csv")]),
}


def snapshot(*rows):
    return [{"snapshot_date": DEFAULT_RUN_DATE} | row for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = make_member_tables(7) | make_merchant_tables()
    tables["cards"] += [
        {
            "card_no": " 07",
            "assign_date": DEFAULT_RUN_DATE,
            "first_name": " A, B\t",
            "mobile": "",
        },
        {"card_no": "x", "mobile_original": "1"},
    ]
    tables["terminals"] += snapshot({"terminal_id": "VIRT01", "participant_id": 100})
    tables["txn"] = [
        *[purchase(1, EVE, card_no="\t07 ")] * 2,
        purchase(2, transaction_date=datetime(2024, 10, 4, 23, 59)),
        purchase(3, card_no="x", terminal_id="VIRT01"),
        purchase(4, tx_type_code="1"),
        purchase(2_000_005, JULY),
    ]
    tables["txn_detail"] = [
        {"transaction_id": transaction_id, "group_code": code, "value": value}
        for transaction_id, code, value in [
            (1, "012", "2.5"),
            (1, "12.0", " 1"),
            (2, "?", "junk"),
        ]
    ]
    tables["contacts"] = snapshot(
        {"card_no": "7", "email": "a@b.example", "mobile": "1"},
        {"card_no": "7", "mobile": "2"},
        {"card_no": "8"},
        {"card_no": "7", "mobile": "3", "snapshot_date": EVE},
    )
    tables["product_groups"] = snapshot(
        *[{"group_code": code} for code in ("12", "12.7", "x")]
    )
    tables["outlets"] = snapshot({"outlet_id": 10}, {"outlet_id": 11})
    object_keys = [BATCH_PREFIX + name for name in ("3.csv", "0.csv.tmp", "0.CSV")]
    object_keys.append(object_keys[0].replace("issue", "issue_test"))
    tables["export_listing"] = [{"object_key": key} for key in object_keys]
    return write_warehouse(tmp_path_factory.mktemp("steps"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_step_returns_expected_rows(spark, data_dir, name):
    columns, expected_rows = EXPECTED[name]
    result_df = discover_jobs()[name](spark, data_dir).selectExpr(*columns.split(", "))
    assert_same_rows(
        result_df, [row if isinstance(row, tuple) else (row,) for row in expected_rows]
    )
