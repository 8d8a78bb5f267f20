"""Tests for the transaction export, including batching and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.errors import RejectedRowsError
from stampbook.operators import joins
from stampbook.plans.export.batches import export_catch_up, write_daily_batches
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.export.documents import (
    EXPORT_SCHEMA,
    get_lines_for_headers,
    transaction_documents,
    transaction_export,
)
from stampbook.plans.export.markers import latest_completed_partition
from stampbook.plans.export.nightly import nightly_deliveries
from stampbook.plans.export.readback import delivered_items, read_export
from stampbook.plans.export.restatement import export_restatement
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.schemas import TABLE_SCHEMAS
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import FileStore
from tests.comparison import assert_same_rows, query_rows
from tests.tables import (
    make_landing_rows,
    make_member_tables,
    make_merchant_tables,
    purchase,
    session_settings,
    read_visible_files,
    write_objects,
)

OCTOBER_PREFIX = "txn/type=issue/year=2024/month=10"
HEADER = ",".join(EXPORT_SCHEMA.names) + "\n"

# The exported CSV record for a synthetic purchase with no line items, contact or outlet.
MINIMAL_RECORD = (
    r'7,{\\"id\\":\\"\\"\,\\"type\\":\\"\\"},50.0,{\\"id\\":1\,\\"transactionId\\":\\"42\\"},'
    r'2024-10-05 12:00:00.000000,,,,{\\"standard\\":0.0\,\\"bonus\\":0.0},'
    r'[{\\"amount\\":0.0\,\\"categoryCode\\":\\"\\"\,'
    r'\\"points\\":{\\"standard\\":0.0\,\\"bonus\\":0.0}\,'
    r'\\"productCode\\":0\,\\"quantity\\":0.0}],T1,issue,0.0,0.0'
    "\n"
)


@pytest.fixture
def published(monkeypatch):
    """Record object keys in publish order, dropping the prefix before `day=`."""
    keys, original_publish = [], FileStore.publish

    def publish_spy(store, staged_path, key):
        original_publish(store, staged_path, key)
        keys.append(key[key.index("day=") :])

    monkeypatch.setattr(FileStore, "publish", publish_spy)
    return keys


def test_exported_record_matches_expected_bytes(spark, warehouse, tmp_path):
    write_daily_batches(spark, warehouse(txn=[purchase(42)]), target=str(tmp_path))
    assert read_visible_files(tmp_path) == {
        f"{OCTOBER_PREFIX}/day=5/0.csv": (HEADER + MINIMAL_RECORD).encode()
    }


def test_large_and_small_doubles_use_scientific_notation(spark, warehouse):
    data_dir = warehouse(
        txn=[purchase(1, std_points_value=1e7, bonus_points_value=0.0001)]
    )
    points = transaction_export(spark, data_dir).first().points
    assert points == r"{\"standard\":1.0E7,\"bonus\":1.0E-4}"


def test_doubles_use_shortest_representation_and_strings_are_unchanged(
    spark, warehouse
):
    contacts = [
        {
            "card_no": "7",
            "email": ":1.9999999999999998E23,",
            "snapshot_date": DEFAULT_RUN_DATE,
        }
    ]
    txn = [
        purchase(1, std_points_value=2e23, bonus_points_value=-1.2345678901234567e-10)
    ]
    row = transaction_export(spark, warehouse(txn=txn, contacts=contacts)).first()
    assert row.points == r"{\"standard\":2.0E23,\"bonus\":-1.2345678901234568E-10}"
    assert ":1.9999999999999998E23," in row.user


@pytest.mark.parametrize("limit", ["-1", "100000"])
def test_late_arriving_ids_do_not_shuffle_full_history(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "salted_join", lambda lines_df, *_: lines_df)
    late_ids_df = spark.range(5, 900_000, 3_000)
    headers_df = spark.range(900_000, 910_000).union(late_ids_df).toDF("transaction_id")
    with session_settings(spark, {joins.BROADCAST_BYTES_SETTING: limit}):
        shuffled_df = get_lines_for_headers(
            headers_df, spark.range(1_000_000).toDF("transaction_id")
        )
    assert (
        headers_df.exceptAll(shuffled_df).isEmpty()
        and shuffled_df.count() < 1.05 * headers_df.count()
    )


def test_duplicate_headers_and_lookup_keys_fan_out_items_but_not_points(
    spark, warehouse
):
    data_dir = warehouse(
        txn=[purchase(1, std_points_value=5.0)] * 2,
        txn_detail=[
            {"transaction_id": 1, "group_code": code} for code in ("012", "N/A")
        ],
        product_groups=[
            {"group_code": code, "snapshot_date": DEFAULT_RUN_DATE}
            for code in ("12", "12.7")
        ],
    )
    document = transaction_documents(spark, data_dir).first()
    assert [item.categoryCode for item in document.products] == [""] * 2 + ["12"] * 4
    assert document.points.standard == 5.0


def test_id_range_is_half_open_and_empty_range_preserves_schema(spark, warehouse):
    data_dir = warehouse(txn=[purchase(n, total_txn_value=float(n)) for n in (1, 2, 3)])
    in_range_df = transaction_export(spark, data_dir, from_id=2, before_id=3)
    assert_same_rows(in_range_df.select("amount"), [(2.0,)])
    empty_df = transaction_export(spark, data_dir, from_id=9)
    assert (
        empty_df.isEmpty()
        and empty_df.schema.simpleString() == EXPORT_SCHEMA.simpleString()
    )


def test_malformed_card_is_exported_as_null_unless_strict(spark, warehouse):
    data_dir = warehouse(txn=[purchase(1, card_no="7x")])
    assert_same_rows(transaction_export(spark, data_dir).select("cardId"), [(None,)])
    with pytest.raises(RejectedRowsError):
        transaction_export(spark, data_dir, strict=True)


def test_hierarchy_supports_snapshot_override_and_terminal_exclusion(spark, warehouse):
    hierarchy_date = date(2024, 10, 6)
    outlets = [{"outlet_id": 10, "snapshot_date": DEFAULT_RUN_DATE}]
    tables = Warehouse(
        spark, warehouse(outlets=outlets, **make_merchant_tables(hierarchy_date))
    )

    def read_terminal_ids(*args):
        return Dimensions.read(tables, DEFAULT_RUN_DATE, *args).outlets.select(
            "terminal_id"
        )

    assert_same_rows(read_terminal_ids(), [(None,)])
    assert_same_rows(read_terminal_ids(hierarchy_date), [("T1",)])
    assert_same_rows(read_terminal_ids(hierarchy_date, ["T1"]), [(None,)])


def test_rerun_removes_stale_batches_and_publishes_marker_last(
    spark, warehouse, tmp_path, published
):
    data_dir = warehouse(txn=[purchase(n) for n in (-1, 9, 10, 19, 45)])
    other_partition = {f"{OCTOBER_PREFIX}/day=4/0.csv": b"finished"}
    target = write_objects(
        tmp_path, other_partition | {f"{OCTOBER_PREFIX}/day=5/1.csv": b"stale"}
    )
    manifest_df = write_daily_batches(spark, data_dir, batch_width=10, target=target)

    expected = [(0, 1, 45, 45), (3, 2, 10, 19), (4, 1, 9, 9), (5, 1, -1, -1)]
    assert_same_rows(manifest_df.drop("object_key"), expected)
    output_files = read_visible_files(tmp_path)
    assert set(output_files) == {
        *other_partition,
        *(row.object_key for row in manifest_df.collect()),
    }
    assert other_partition.items() <= output_files.items()
    assert published[-1] == "day=5/0.csv"


def test_empty_partition_writes_no_files(spark, empty_dir, tmp_path):
    assert write_daily_batches(spark, empty_dir, target=str(tmp_path)).isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_empty_rerun_withdraws_published_partition(spark, empty_dir, tmp_path):
    target = write_objects(
        tmp_path, {f"{OCTOBER_PREFIX}/day=5/{n}.csv": b"stale" for n in (0, 2)}
    )
    assert write_daily_batches(spark, empty_dir, target=target).isEmpty()
    assert (
        read_visible_files(tmp_path) == {}
        and not (tmp_path / OCTOBER_PREFIX / "day=5").exists()
    )
    assert {file.name for file in tmp_path.rglob("_withdrawn/**/*.csv")} == {
        "0.csv",
        "2.csv",
    }


def test_record_embedded_in_merchant_reference_is_not_counted(spark, warehouse):
    # These field values intentionally mimic an exported record.
    gateway = r"{\"id\":1,\"transactionId\":\"9\"}"
    txn = [
        purchase(
            1,
            merch_ref=f"x\n{MINIMAL_RECORD}y",
            form_of_pmt="a\nb",
            terminal_id=gateway,
        )
    ]
    assert write_daily_batches(spark, warehouse(txn=txn)).first()[1:] == (0, 1, 1, 1)


@pytest.mark.parametrize("done", ["done", "_SUCCESS"])
def test_finds_latest_completed_partition_on_filesystem(
    spark, empty_dir, tmp_path, done
):
    keys = [
        f"month=9/day=30/{done}",
        f"month=10/day=1/{done}",
        f"month=10/day=2/un{done}",
    ]
    store = write_objects(tmp_path, {f"feeds/a/year=2024/{key}": b"" for key in keys})
    options = {
        "prefix": "feeds/",
        "feeds": ("a", "b"),
        "marker": done,
        "default_day": DEFAULT_RUN_DATE,
    }
    actual_df = latest_completed_partition(spark, empty_dir, store=store, **options)
    assert_same_rows(
        actual_df,
        [("a", date(2024, 10, 1), False, 2), ("b", DEFAULT_RUN_DATE, True, 0)],
    )


@pytest.fixture
def catch_up(spark, warehouse):
    """Return a catch-up runner that seeds 1-2 October as complete and 3-4 October as incomplete."""
    txn = [
        purchase(10 * day + n, date(2024, 10, day))
        for day in (1, 2, 3, 5)
        for n in (0, 5)
    ]
    data_dir = warehouse(txn=txn)
    existing_files = {
        f"{OCTOBER_PREFIX}/day={key}.csv": b"old"
        for key in ("1/0", "2/0", "3/7", "4/7")
    }

    def run(target: Path):
        if not target.exists():
            write_objects(target, existing_files)
        return export_catch_up(spark, data_dir, batch_width=5, target=str(target))

    return run


def test_catch_up_commits_partitions_in_date_order(catch_up, tmp_path, published):
    summary_rows = catch_up(tmp_path / "out").collect()
    assert {row.export_date.day: row.file_count for row in summary_rows} == {
        2: 2,
        3: 2,
        4: 0,
        5: 2,
    }
    assert published == [f"day={day}/{n}.csv" for day in (2, 3, 5) for n in (1, 0)]
    output_files = read_visible_files(tmp_path / "out")
    assert [key for key, body in output_files.items() if body == b"old"] == [
        f"{OCTOBER_PREFIX}/day=1/0.csv"
    ]
    assert [row.export_date for row in catch_up(tmp_path / "out").collect()] == [
        DEFAULT_RUN_DATE
    ]


def test_resumed_catch_up_matches_uninterrupted_run(catch_up, tmp_path, monkeypatch):
    catch_up(tmp_path / "unbroken")
    failure_points = ["day=2/0.csv", "day=5/1.csv"]
    original_publish = FileStore.publish

    def publish_or_fail(store, staged_path, key):
        if failure_points and key.endswith(failure_points[0]):
            raise InterruptedError(failure_points.pop(0))
        original_publish(store, staged_path, key)

    monkeypatch.setattr(FileStore, "publish", publish_or_fail)
    while failure_points:
        with pytest.raises(InterruptedError):
            catch_up(tmp_path / "stopped")
    catch_up(tmp_path / "stopped")
    assert read_visible_files(tmp_path / "stopped") == read_visible_files(
        tmp_path / "unbroken"
    )


def test_edge_case_items_round_trip_through_export(spark, odd_dir, tmp_path):
    write_daily_batches(spark, odd_dir, target=str(tmp_path))
    actual_df = delivered_items(
        spark, f"{tmp_path}/{OCTOBER_PREFIX}/day=5", strict=True
    )
    expected_sql = """
        SELECT typed.transaction_id, item_no, cardId, typed.member.id,
               nullif(merchantReference, ''), item.amount, item.categoryCode, item.productCode,
               item.quantity
        FROM (
            SELECT *, unnest(typed.products) AS item,
                   generate_subscripts(typed.products, 1) AS item_no
            FROM export_rows
            WHERE partition_dt = DATE '2024-10-05'
        )
    """
    assert_same_rows(
        actual_df, [row.values() for row in query_rows(odd_dir, expected_sql)]
    )


def test_corrupt_records_are_written_to_rejects(spark, tmp_path):
    # The last three records are intentionally malformed.
    records = [
        MINIMAL_RECORD,
        "1,2\n",
        *[MINIMAL_RECORD.replace("}]", suffix) for suffix in ("}", "}]x")],
    ]
    path = write_objects(
        tmp_path / "in", {"0.csv": (HEADER + "".join(records)).encode()}
    )
    valid_df = read_export(spark, path, RejectsWriter(spark, str(tmp_path / "rejects")))
    assert_same_rows(valid_df.select("gateway.transactionId"), [("42",)])
    rejects_df = spark.read.parquet(str(tmp_path / "rejects" / "unreadable_records"))
    assert_same_rows(
        rejects_df.select("problem"), [("field_count",), ("json",), ("json",)]
    )


def make_listing(*keys):
    return [{"object_key": key, "size_bytes": 1} for key in keys]


def test_restates_only_delivered_records_that_changed(spark, warehouse, tmp_path):
    txn = [*map(purchase, (1, 2, 3)), purchase(4, total_txn_value=None)]
    corrections_csv = (
        b"line_no,transaction_id,amount,action\n1,1,9,\n2,1,8,\n3,2,,void\n4,3,50,\n"
    )
    corrections_csv += b"5,4,0,\n6,5,1,\n7,99,1,add\n8,3,junk,amend\n"
    data_dir = warehouse(
        txn=[*txn, purchase(5, date(2024, 10, 4))],
        landing_files=make_landing_rows({"inbox/a.csv": corrections_csv}),
        export_listing=make_listing(
            *[f"{OCTOBER_PREFIX}/day={key}.csv" for key in ("5/0", "05/0", "4/1")]
        ),
    )
    delivered_files = {f"{OCTOBER_PREFIX}/day=5/0.csv": b"sent"}
    target = write_objects(
        tmp_path / "out", delivered_files | {"restatements/old.csv": b"stale"}
    )
    restated_df = export_restatement(
        spark, data_dir, target=target, rejects_dir=str(tmp_path / "rejects")
    )
    changes_df = restated_df.select(
        "transaction_id", "change", "previous_amount", "amount"
    )
    expected = [
        (1, "amend", 50.0, 8.0),
        (2, "void", 50.0, None),
        (4, "amend", None, 0.0),
    ]
    assert_same_rows(changes_df, expected)
    exported_df = transaction_export(spark, data_dir).drop("amount")
    assert restated_df.select(exported_df.columns).exceptAll(exported_df).isEmpty()
    output_files = read_visible_files(tmp_path / "out")
    assert (
        delivered_files.items() <= output_files.items()
        and b"stale" not in output_files.values()
    )
    assert b"\n2024-10-05,2,void,50.0,inbox/a.csv,7,{\\\\" in b"".join(
        output_files.values()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rejects/invalid_corrections").first().line_no
        == 8
    )


def test_nightly_job_reads_catalog_tables_and_applies_overrides(
    spark, warehouse, tmp_path
):
    previous_day = date(2024, 10, 4)
    outlets = [
        {
            "outlet_id": 10,
            "latitude": 1.5,
            "longitude": 2.5,
            "snapshot_date": previous_day,
        }
    ]
    txn = [purchase(1, previous_day, card_no="8"), purchase(2)]
    data_dir = warehouse(
        txn=txn, outlets=outlets, **make_merchant_tables(), **make_member_tables(7)
    )
    spark.sql("CREATE DATABASE night")
    for table in TABLE_SCHEMAS:
        name = "headers" if table == "txn" else table
        spark.catalog.createTable(f"night.{name}", f"{data_dir}/{table}.parquet")
    with pytest.raises(AnalysisException, match="txn"):
        nightly_deliveries(spark, "night", target=str(tmp_path))
    assert read_visible_files(tmp_path) == {}

    options = {"table_names": {"txn": "night.headers"}, "target": str(tmp_path)}
    campaign_row = ("2024-10-05/first_purchases.csv", 2, 7, 50.0, *[None] * 5)
    for excluded, coordinates in [((), (1.5, 2.5)), (("T1",), (0.0, 0.0))]:
        log_df = nightly_deliveries(
            spark, "night", excluded_terminals=excluded, **options
        )
        export_row = (
            f"{OCTOBER_PREFIX}/day=4/0.csv",
            1,
            8,
            50.0,
            "",
            "",
            *coordinates,
            1,
        )
        assert_same_rows(log_df, [export_row, campaign_row])
        assert set(read_visible_files(tmp_path)) == {export_row[0], campaign_row[0]}
