"""Test user-supplied SQL statements and the date spine of run days."""

import pytest

from stampbook.plans.warehouse.run_days import date_spine
from stampbook.plans.warehouse.statements import sql_preview, sql_source
from tests.comparison import assert_same_rows, get_query_plan
from tests.tables import make_member_tables, purchase, session_settings


@pytest.fixture
def data_dir(warehouse):
    return warehouse(txn=[purchase(n) for n in range(1200)], **make_member_tables(7))


def test_sql_source_resolves_table_names_and_binds_parameters(spark, data_dir):
    statement = "SELECT transaction_id FROM txn JOIN CARDS USING (card_no) WHERE card_no = :card"

    def count_transactions(card):
        return sql_source(
            spark, data_dir, statement=statement, parameters={"card": card}
        ).count()

    assert count_transactions("7") == 1200
    assert count_transactions("x' OR '1' = '1") == 0


@pytest.mark.parametrize(
    ("own_limit", "cap", "rows"), [("", 3, 3), ("LIMIT 2", 3, 2), ("LIMIT 9", 3, 3)]
)
def test_preview_preserves_statement_sort_order(spark, data_dir, own_limit, cap, rows):
    statement = f"SELECT transaction_id FROM txn ORDER BY 1 DESC {own_limit}"
    preview_df = sql_preview(spark, data_dir, statement=statement, cap=cap)
    assert_same_rows(preview_df, [(1, 1199), (2, 1198), (3, 1197)][:rows])


def test_preview_row_cap_can_be_disabled(spark, data_dir):
    assert sql_preview(spark, data_dir).count() == 1000
    assert sql_preview(spark, data_dir, cap=None).count() == 1200


def test_uncapped_preview_numbers_rows_across_multiple_partitions(spark, data_dir):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        preview_df = sql_preview(spark, data_dir, cap=None)
    assert preview_df.dtypes == sql_preview(spark, data_dir).dtypes
    assert_same_rows(
        preview_df.select("position", "transaction_id"),
        [(n + 1, n) for n in range(1200)],
    )
    assert len(preview_df.inputFiles()) > 1 and "SinglePartition" not in get_query_plan(
        preview_df
    )


def test_date_spine_supports_custom_date_formats(spark, data_dir):
    options = {"input_format": "yyyyMMdd", "output_format": "d.M."}
    spine_df = date_spine(spark, data_dir, start="20241004", end="20241005", **options)
    assert_same_rows(
        spine_df.select("iso_text", "row_count"), [("4.10.", 0), ("5.10.", 1200)]
    )
    assert date_spine(
        spark, data_dir, start="20241005", end="20241004", **options
    ).isEmpty()
