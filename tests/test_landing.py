"""Tests for ingesting partner files. The files are synthetic, and some are deliberately corrupt."""

import csv
import gzip
import io
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stampbook.errors import RejectedRowsError
from stampbook.plans.landing import audits, loading
from stampbook.plans.landing.corrections import correction_merge
from stampbook.sources import records as record_sources
from stampbook.sources.decoding import RECORDS_PER_CHUNK
from tests.comparison import assert_same_rows, query_rows
from tests.odd_rows import FIRST_CARD, generate_edge_case_tables
from tests.tables import make_landing_rows, to_parquet_bytes, purchase, write_objects


def try_cast(target_type, value):
    try:
        return None if value is None else target_type(value)
    except ValueError:
        return None


def cast_fields(row):
    py_types = {"bigint": int, "double": float, "string": str}
    fields = loading.CORRECTION_FIELDS.items()
    return {
        name: try_cast(py_types[dtype.simpleString()], row.get(name))
        for name, dtype in fields
    }


@pytest.fixture(scope="module")
def sample_records(sample_dir):
    """Return the sample inbox records, read one whole file at a time without Spark."""
    records = []
    for file in query_rows(
        sample_dir, "FROM landing_files WHERE object_key LIKE 'inbox%'"
    ):
        key, body = file["object_key"], file.pop("body")
        if key.endswith(".parquet"):
            rows = pq.read_table(io.BytesIO(body)).to_pylist()
        elif key.endswith((".csv", ".csv.gz", ".csv.zip")):
            try:
                text = (body if key.endswith(".csv") else gzip.decompress(body)).decode(
                    "utf-8-sig"
                )
            except EOFError:
                continue
            reader = csv.DictReader(io.StringIO(text, newline=""))
            rows = [
                {name: value or None for name, value in row.items()} for row in reader
            ]
        else:
            continue
        records += [file | cast_fields(row) for row in rows]
    return records


def test_read_prefix_matches_sample_records(spark, sample_dir, sample_records):
    df = loading.read_prefix(spark, sample_dir)
    assert_same_rows(df, [[row[name] for name in df.columns] for row in sample_records])


@pytest.mark.parametrize(
    ("job", "suffix"),
    [
        (loading.read_csv, ".csv"),
        (loading.read_csv_gzip, ".csv.gz"),
        (loading.read_parquet, ".parquet"),
    ],
)
def test_format_reader_matches_sample_records(
    spark, sample_dir, sample_records, job, suffix
):
    df = job(spark, sample_dir)
    assert set(df.columns) == {"object_key", *loading.CORRECTION_FIELDS}
    rows = [row for row in sample_records if row["object_key"].endswith(suffix)]
    expected = [(row["object_key"], *cast_fields(row).values()) for row in rows]
    actual = [
        (row.object_key, *cast_fields(row.asDict()).values()) for row in df.collect()
    ]
    assert_same_rows(actual, expected)


def test_correction_merge_matches_reference_on_sample(
    spark, sample_dir, sample_records
):
    originals = query_rows(
        sample_dir, "SELECT transaction_id, total_txn_value FROM transactions"
    )
    table = {
        row["transaction_id"]: (row["total_txn_value"], "original", None)
        for row in originals
    }
    original_ids = set(table)
    for row in sorted(
        sample_records, key=itemgetter("modified_at", "object_key", "line_no")
    ):
        transaction_id = row["transaction_id"]
        if row["action"] == "void":
            table.pop(transaction_id, None)
        elif transaction_id is not None and row["amount"] is not None:
            state = "updated" if transaction_id in original_ids else "inserted"
            table[transaction_id] = (row["amount"], state, row["object_key"])
    expected = [(transaction_id, *row) for transaction_id, row in table.items()]
    assert_same_rows(correction_merge(spark, sample_dir), expected)


def test_parse_format_dates_counts_all_sample_dates(spark, sample_dir, sample_records):
    df = audits.parse_format_dates(spark, sample_dir).select(
        "booked_on", "record_count"
    )
    expected = Counter(
        row["booked_on"] for row in sample_records if row["booked_on"] is not None
    )
    assert dict(df.collect()) == expected


@pytest.fixture(params=["table", "folder"])
def odd_store(request, tmp_path):
    """Return job options that read the edge-case files from the warehouse or from a directory."""
    files = {
        file["object_key"]: file["body"]
        for file in generate_edge_case_tables()["landing_files"]
    }
    return (
        {"store": write_objects(tmp_path / "store", files)}
        if request.param == "folder"
        else {}
    )


def test_read_prefix_unions_by_name_and_reports_rejects(
    spark, odd_dir, odd_store, tmp_path
):
    df = loading.read_prefix(
        spark, odd_dir, rejects_dir=str(tmp_path / "rejects"), **odd_store
    )
    csv_rows = [
        (1, 7, None, 1.5, None, 'a,"b"\nc'),
        (2, *[None] * 4, "NA"),
        (3, 8, *[None] * 4),
    ]
    keys = ["inbox/a b.csv", "inbox/zipped.csv.gz", "inbox_resent/again.csv.zip"]
    expected = [(key, *row) for key in keys for row in csv_rows] + [
        ("inbox/marked.csv", None, None, "007", None, " 2024-7-2", None),
        ("inbox/typed.parquet", None, None, str(FIRST_CARD), 1e-7, None, ""),
    ]
    assert_same_rows(df.drop("action", "clerk"), expected)

    def read_rejected_keys(name):
        rejects_df = spark.read.parquet(f"{tmp_path}/rejects/{name}")
        return {row.object_key for row in rejects_df.collect()}

    assert read_rejected_keys("skipped_objects") == {"inbox/shouting.CSV"}
    corrupt_keys = {"inbox/cut.csv.gz", "inbox/cut.parquet", "inbox/latin.csv"}
    assert read_rejected_keys("undecodable_objects") == corrupt_keys


def test_strict_read_fails_only_on_undecodable_files(spark, odd_dir):
    assert loading.read_prefix(spark, odd_dir, prefix="inbox/s", strict=True).isEmpty()
    with pytest.raises(RejectedRowsError):
        loading.read_prefix(spark, odd_dir, strict=True)


def test_unmatched_prefix_returns_empty_dataframe(spark, odd_dir, odd_store):
    df = loading.read_prefix(spark, odd_dir, prefix="outbox", **odd_store)
    assert df.isEmpty() and df.columns == ["object_key", *loading.CORRECTION_FIELDS]


def test_exact_key_reads_single_file_with_arbitrary_columns(spark, warehouse):
    files = {
        "a.csv": b"x.y,n,format,Records\n1.5,2,z,\n",
        "a.csv.gz": gzip.compress(b"n\n3\n"),
    }
    data_dir = warehouse(landing_files=make_landing_rows(files))
    df = loading.read_prefix(spark, data_dir, prefix="a.csv", infer_columns=True)
    assert df.columns == ["object_key", "x.y", "n", "format", "Records"]
    assert df.collect() == [("a.csv", 1.5, 2, "z", None)]


def test_parquet_types_are_preserved_unless_schemas_conflict(spark, warehouse):
    row = {
        "card": "007",
        "day": date(2024, 7, 2),
        "at": datetime(2024, 7, 2, 1, 2, 3, 4),
    }
    row |= {"price": Decimal("1.50"), "ok": True, "size": 1, "code": 5}
    parquet_bytes = to_parquet_bytes(**{name: [value] for name, value in row.items()})
    files = {
        "inbox/a.parquet": parquet_bytes,
        "inbox/b.csv": b"code,size,day\nx,0.5,\n",
    }
    df = loading.read_prefix(
        spark, warehouse(landing_files=make_landing_rows(files)), infer_columns=True
    )
    parquet_row, csv_row = df.orderBy("object_key").drop("object_key").collect()
    assert parquet_row.asDict() == row | {"size": 1.0, "code": "5"}
    assert csv_row.asDict() == dict.fromkeys(row) | {"size": 0.5, "code": "x"}


def test_schema_evolution_of_nested_decimal_and_binary_columns(spark, warehouse):
    old = to_parquet_bytes(
        blob=[b"\xff"], at=[{"x": 1}], price=[Decimal("1.5")], tags=[["a", None]]
    )
    new = to_parquet_bytes(
        price=[Decimal("20.25")], at=[{"y": "b", "x": None}], tags=["z"], no=[None]
    )
    files = {"inbox/a.parquet": old, "inbox/b.parquet": new, "inbox/empty.parquet": b""}
    df = loading.read_parquet(
        spark, warehouse(landing_files=make_landing_rows(files)), strict=True
    )
    assert df.orderBy("object_key").drop("object_key").collect() == [
        (b"\xff", (1, None), Decimal("1.50"), '["a",null]', None),
        (None, (None, "b"), Decimal("20.25"), "z", None),
    ]


def test_parquet_read_tolerates_out_of_range_dates_and_decodes_binary(spark, warehouse):
    far_future = pa.array([3_000_000], pa.int32()).cast(pa.date32())
    body = to_parquet_bytes(
        unlisted=far_future, note=[b"hello"], action=[b"void"], transaction_id=[1]
    )
    files = make_landing_rows(
        {"inbox/a.parquet": body, "inbox/b.parquet": to_parquet_bytes(other=far_future)}
    )
    data_dir = warehouse(landing_files=files, txn=[purchase(1)])
    df = loading.read_prefix(spark, data_dir, strict=True).select("note", "action")
    assert_same_rows(df, [("hello", "void"), (None, None)])
    assert_same_rows(
        audits.landing_file_audit(spark, data_dir).select("record_count"), [(1,)] * 2
    )
    assert correction_merge(spark, data_dir).isEmpty()


def test_card_numbers_keep_precision_and_corrupt_files_are_reported(
    spark, warehouse, tmp_path
):
    files = {
        "inbox/a.csv.gz": gzip.compress(b"card_no\n9910000000000001\n"),
        "inbox/b.csv.gz": gzip.compress(b"card_no\n9.91E+15\n"),
        "inbox/cut.csv.gz": gzip.compress(b"card_no\n1\n")[:-9],
        "inbox/a.parquet": to_parquet_bytes(card_no=[FIRST_CARD]),
        "inbox/b.parquet": to_parquet_bytes(card_no=[0.5]),
    }
    data_dir = warehouse(landing_files=make_landing_rows(files))
    df = loading.read_csv_gzip(spark, data_dir, rejects_dir=str(tmp_path)).select(
        "card_no"
    )
    assert_same_rows(df, [("9910000000000001",), ("9.91E+15",)])
    assert (
        spark.read.parquet(f"{tmp_path}/undecodable_objects").first()[0]
        == "inbox/cut.csv.gz"
    )
    df = loading.read_parquet(spark, data_dir).select("card_no")
    assert_same_rows(df, [("9910000000000001",), ("0.5",)])


def test_max_columns_is_configurable(spark, warehouse):
    data_dir = warehouse(
        landing_files=make_landing_rows({"inbox/a.csv": b"a,b,c\n1,2,3\n"})
    )
    assert loading.read_csv(spark, data_dir, max_columns=None).first()[1:] == (1, 2, 3)
    with pytest.raises(ValueError, match="max_columns=2"):
        loading.read_csv(spark, data_dir, max_columns=2)


def test_table_and_directory_sources_match_for_special_file_names(
    spark, warehouse, tmp_path
):
    keys = [
        "inbox/_late.csv",
        "inbox/.b.csv",
        "inbox/_resend/c.csv",
        "inbox/2024-10-05T10:00.csv",
    ]
    files = dict.fromkeys(keys, b"line_no\n1\n") | {"inbox/_empty.csv": b""}
    data_dir = warehouse(landing_files=make_landing_rows(files))
    for store in (None, write_objects(tmp_path, files)):
        df = loading.read_prefix(spark, data_dir, store=store, strict=True)
        assert_same_rows(df.select("object_key", "line_no"), [(key, 1) for key in keys])


def test_large_parquet_file_is_split_by_row_group(
    spark, empty_dir, tmp_path, monkeypatch
):
    pq.write_table(
        pa.table({"n": range(50_000)}), tmp_path / "a.parquet", row_group_size=7_000
    )
    monkeypatch.setattr(record_sources, "TASK_BYTES", 50_000)
    df = loading.read_parquet(spark, empty_dir, store=str(tmp_path), prefix="a.parquet")
    assert sorted(row.n for row in df.collect()) == list(range(50_000))
    assert len(df.inputFiles()) > 2


def test_multi_chunk_file_read_is_all_or_nothing(spark, warehouse):
    count = 2 * RECORDS_PER_CHUNK + 1
    body = b"note\n" + b"x" * 200_000 + b"\n" + b"y\n" * (count - 1)
    data_dir = warehouse(
        landing_files=make_landing_rows(
            {"inbox/a.csv": body, "inbox/b.csv": body + b"\xff"}
        )
    )
    counts_df = loading.read_prefix(spark, data_dir).groupBy("object_key").count()
    assert counts_df.collect() == [("inbox/a.csv", count)]


def test_compression_is_detected_from_content(spark, odd_dir, odd_store):
    df = loading.read_csv_detect_gzip(spark, odd_dir, fields=("amount",), **odd_store)
    files = [("legacy/plain.csv.gz", False), ("legacy/zipped.dat", True)]
    assert_same_rows(
        df, [(*file, amount) for file in files for amount in ("1.5", "tbc", None)]
    )


def test_file_audit_detects_format_from_content(spark, odd_dir, odd_store):
    df = audits.landing_file_audit(spark, odd_dir, **odd_store).drop("size_bytes")
    expected = [
        ("inbox/a b.csv", "text", True, 3),
        ("inbox/marked.csv", "text", True, 1),
        ("inbox/zipped.csv.gz", "gzip", True, 3),
        ("inbox_resent/again.csv.zip", "gzip", True, 3),
        ("inbox/typed.parquet", "parquet", True, 1),
        ("inbox/header.csv", "text", True, 0),
        ("inbox/empty.csv", "empty", False, 0),
        ("inbox/cut.csv.gz", "gzip", True, None),
        ("inbox/latin.csv", "text", True, None),
        ("inbox/cut.parquet", "parquet", True, None),
        ("inbox/shouting.CSV", "text", False, 3),
        ("legacy/plain.csv.gz", "text", False, 3),
        ("legacy/zipped.dat", "gzip", False, 3),
        ("legacy/cut.csv", "gzip", False, None),
    ]
    assert_same_rows(df, expected)


def test_file_inventory_lists_directory(spark, empty_dir, tmp_path):
    store = write_objects(tmp_path, {"a/year=2024/month=7/day=2/3.csv": b"", "b": b"x"})
    (row,) = audits.file_inventory(spark, empty_dir, prefix="a", store=store).collect()
    assert (row.size_bytes, row.partition_date, row.batch_no) == (
        0,
        date(2024, 7, 2),
        3,
    )


def test_schema_inference_uses_all_values(spark, warehouse):
    files = {
        "inbox/a.csv": b"i,d,long,s,none,i\n+1,1,1234567890123456789,1,, \n 2 ,.5e1,1,nan\n,,,\n",
        "inbox/header.csv": b"a,\n",
        "inbox/empty.csv": b"\n",
    }
    df = audits.read_csv_inferred_schema(
        spark, warehouse(landing_files=make_landing_rows(files))
    )
    expected = [
        ("inbox/a.csv", 1, "i", "bigint", 3, 1),
        ("inbox/a.csv", 2, "d", "double", 3, 1),
        ("inbox/a.csv", 3, "long", "double", 3, 1),
        ("inbox/a.csv", 4, "s", "string", 3, 1),
        ("inbox/a.csv", 5, "none", "empty", 3, 3),
        ("inbox/a.csv", 6, "i", "string", 3, 2),
        ("inbox/header.csv", 1, "a", "empty", 0, 0),
        ("inbox/header.csv", 2, "", "empty", 0, 0),
    ]
    assert_same_rows(df, expected)


def test_parse_format_dates_preserves_raw_strings(spark, warehouse):
    body = b"booked_on\n 2024-7-2\n02/07/2024\n20240702\n20240702\n2024-09-31\n"
    df = audits.parse_format_dates(
        spark, warehouse(landing_files=make_landing_rows({"inbox.csv": body}))
    )
    parsed = (date(2024, 7, 2), "2024-07-02")
    expected = [
        (" 2024-7-2", "iso", *parsed, 1),
        ("02/07/2024", "dmy", *parsed, 1),
        ("20240702", "compact", *parsed, 2),
        ("2024-09-31", "invalid", None, None, 1),
    ]
    assert_same_rows(df, expected)


def test_correction_merge_is_idempotent_and_handles_out_of_order_files(
    spark, warehouse, tmp_path
):
    header = b"line_no,transaction_id,amount,action\n"
    newer = (
        header
        + b"1,1,11,\n,1,99,\n2,2,22,amend\n2,2,,void\n3,9,1,add\n3,9,2,add\n4,3,5,VOID\n"
    )
    older = header + b"9,1,,void\n9,2,77,amend\n9,4,44,add\n"
    txn = [purchase(n) for n in (1, 2, 3, 3, 4)]
    options = {
        "target": str(tmp_path / "table"),
        "rejects_dir": str(tmp_path / "rejects"),
    }

    def merge_file(key, body, day):
        files = make_landing_rows({key: body}, datetime(2024, 10, day))
        return correction_merge(
            spark, warehouse(txn=txn, landing_files=files), **options
        )

    merge_file("inbox/new.csv", newer, 2)
    merge_file("inbox/old.csv", older, 1)
    expected = [
        (1, 11.0, "updated", "inbox/new.csv"),
        (3, 50.0, "original", None),
        (4, 44.0, "updated", "inbox/old.csv"),
        (9, 2.0, "inserted", "inbox/new.csv"),
    ]
    assert_same_rows(merge_file("inbox/new.csv", newer, 2), expected)
    invalid_df = spark.read.parquet(str(tmp_path / "rejects" / "invalid_corrections"))
    assert_same_rows(
        invalid_df.select("object_key", "action"), [("inbox/new.csv", "VOID")]
    )
