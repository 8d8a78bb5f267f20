"""Tests for file writers and readers.

Output is checked byte for byte because a round trip can hide a symmetric bug.
"""

import gzip
import re
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stampbook.functions.dialects import CsvDialect
from stampbook.plans.warehouse.publishing import (
    publish_active_cards,
    typed_line_items,
    write_by_extension,
)
from stampbook.sinks.catalog import replace_table
from stampbook.sinks.files import (
    write_escaped_csv,
    write_parquet,
    write_quoted_csv,
    write_table,
)
from stampbook.sources.delimited import read_escaped_records, read_quoted_csv
from stampbook.sources.files import TABLE_SUFFIXES, read_dated_parquet, read_table
from stampbook.sources.objects import list_objects, list_objects_with_locations
from stampbook.sources.stores import FileSystemCache
from stampbook.storage import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from tests.comparison import assert_same_rows
from tests.tables import purchase, session_settings, read_visible_files, write_objects

# All strings of up to three characters that are special in at least one CSV dialect.
SPECIAL_CHAR_STRINGS = [
    "".join(chars) for chars in product(["", *',\\\r\n" é#'], repeat=3)
]


@pytest.fixture
def awkward(spark):
    rows = [
        (text, index, text) for index, text in enumerate(SPECIAL_CHAR_STRINGS) if text
    ]
    return spark.createDataFrame(
        [*rows, (None, None, None)], "`a,b` string, n int, `c.d` string"
    )


def test_escaped_csv_writes_exact_bytes(spark, tmp_path):
    row = (
        "a,b",
        'x\\"y',
        " O'N\r\n",
        "",
        None,
        date(2024, 10, 5),
        datetime(2024, 10, 5, 13, 4, 9),
    )
    schema = "a string, b string, c string, d string, e int, f date, g timestamp_ntz"
    write_escaped_csv(spark.createDataFrame([row], schema), str(tmp_path / "out"))
    header = b"a,b,c,d,e,f,g\n"
    record = b"a\\,b,x\\\\\"y, O'N\\\r\\\n,,,2024-10-05,2024-10-05 13:04:09.000000\n"
    assert set(read_visible_files(tmp_path).values()) - {header} == {header + record}


def test_quoted_csv_writes_exact_bytes(spark, tmp_path):
    row = (
        "#1",
        "a,b",
        'say "hi"',
        " back\\ ",
        "x\ry",
        "",
        None,
        datetime(2024, 10, 5, 1, 2, 3, 4),
    )
    schema = "a string, b string, c string, d string, e string, f string, g int, h timestamp_ntz"
    df = spark.createDataFrame([row], schema).coalesce(1)
    write_quoted_csv(df, str(tmp_path / "out"), compression="gzip")
    record = b'#1,"a,b","say ""hi""", back\\ ,"x\ry",,,2024-10-05 01:02:03.000004\n'
    assert list(read_visible_files(tmp_path).values()) == [
        b"a,b,c,d,e,f,g,h\n" + record
    ]


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (CsvDialect(escape="+"), "a,n,c,d\nO'N\\+,,1,,++\"+\n\n"),
        (CsvDialect("minimal"), "a,n,c,d\n'O''N\\\\,',1,,'+\"\n'\n"),
        (CsvDialect("all", '"', None), '"a","n","c","d"\n"O\'N\\,","1","","+""\n"\n'),
        (
            CsvDialect("nonnumeric", "^", None),
            "^a^,^n^,^c^,^d^\n^O'N\\,^,1,^^,^+\"\n^\n",
        ),
    ],
)
def test_custom_dialect_writes_exact_bytes_and_round_trips(
    spark, tmp_path, dialect, expected
):
    df = spark.createDataFrame(
        [("O'N\\,", 1, None, '+"\n')], "a string, n int, c date, d string"
    )
    target = str(tmp_path / "out.csv.gz")
    write_table(df, target, dialect=dialect)
    assert max(read_visible_files(tmp_path).values()) == expected.encode()
    for whole_file_bytes in (0, 1 << 20):
        result_df = read_escaped_records(
            spark, target, whole_file_bytes, dialect
        ).select("record")
        assert result_df.collect() == [(expected.partition("\n")[2][:-1],)]


@pytest.mark.parametrize(
    "options", [{"quoting": "some"}, {"escape": None}, {"quote": ","}]
)
def test_invalid_dialect_raises(options):
    with pytest.raises(ValueError):
        CsvDialect(**options)


def test_each_escaped_csv_file_starts_with_one_header(spark, tmp_path):
    df = spark.range(0, 25, 1, 2)
    write_escaped_csv(df, str(tmp_path / "out"), compression="gzip", records_per_file=5)
    files = read_visible_files(tmp_path)
    assert len(files) >= 6 and all(name.endswith(".gz") for name in files)
    assert all(re.fullmatch(rb"id\n([0-9]+\n){0,5}", body) for body in files.values())


@pytest.mark.parametrize("quoted", [False, True])
def test_empty_table_writes_header(spark, tmp_path, quoted):
    write_table(spark.range(0), str(tmp_path / "none.csv.gz"), quoted=quoted)
    assert list(read_visible_files(tmp_path).values()) == [b"id\n"]


@pytest.mark.parametrize("quoted", [False, True])
@pytest.mark.parametrize("suffix", TABLE_SUFFIXES)
def test_rerun_overwrites_target_and_round_trips(
    spark, awkward, tmp_path, suffix, quoted
):
    target = str(tmp_path / f"table{suffix}")
    write_table(spark.range(50), target, quoted=quoted)
    write_table(awkward, target, quoted=quoted)
    assert_same_rows(read_table(spark, target, awkward.schema, quoted=quoted), awkward)


def test_read_quoted_csv_infers_schema(spark, tmp_path):
    files = {
        "a.csv": b'n,text\r\n1,"x\r\ny"\r\n',
        "b.csv.gz": gzip.compress(b"n,text\n2.5,z\n"),
    }
    df = read_quoted_csv(spark, write_objects(tmp_path, files))
    assert_same_rows(
        df.select("n", F.replace("text", F.lit("\r"))), [(1.0, "x\ny"), (2.5, "z")]
    )


def test_split_read_matches_whole_file_read(spark, awkward, tmp_path):
    target = str(tmp_path / "out")
    write_escaped_csv(awkward.coalesce(1), target)
    expected = read_escaped_records(spark, target).collect()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "211"}):
        assert_same_rows(
            read_escaped_records(spark, target, whole_file_bytes=0), expected
        )


def test_unknown_suffix_raises_before_any_write(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="cards.json"):
        write_by_extension(
            spark, odd_dir, names=("cards.csv", "cards.json"), target=str(tmp_path)
        )
    assert read_visible_files(tmp_path) == {}


def test_write_error_fails_job(spark, odd_dir, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises((Py4JJavaError, PySparkException, OSError)):
        write_by_extension(spark, odd_dir, target=str(tmp_path / "file"))


def test_typed_line_items_are_gzip_compressed(spark, odd_dir, tmp_path):
    typed_line_items(spark, odd_dir, target=str(tmp_path))
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("typed_lines/*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"GZIP"}


def test_read_dated_parquet_prunes_partitions(spark, tmp_path):
    days = [(2024, 9, 29), (2024, 9, 30), (2024, 10, 2), (2024, 10, 30), (2023, 10, 1)]
    df = spark.createDataFrame(days, "year int, month int, day int").withColumn(
        "n", F.lit(1)
    )
    write_parquet(df, str(tmp_path), partition_by=["year", "month", "day"])
    (pruned_file,) = tmp_path.glob("year=2024/month=9/day=29/*.parquet")
    assert pq.read_schema(pruned_file).names == ["n"]
    pruned_file.write_text(
        "Corrupted for the test: opening this file would fail the read."
    )
    date_range = date(2024, 9, 30), date(2024, 10, 2)
    result_df = read_dated_parquet(spark, str(tmp_path), *date_range)
    assert_same_rows(result_df.select("year", "month", "day"), days[1:3])
    assert read_dated_parquet(
        spark, str(tmp_path), *reversed(date_range), df.schema
    ).isEmpty()


def test_publish_overwrites_existing_table(spark, warehouse):
    txn = [purchase(1, date(2024, 9, 28), card_no="1"), purchase(2, card_no="2")]
    data_dir = warehouse(txn=txn)
    publish_active_cards(spark, data_dir, run_day=date(2024, 10, 4), name="published")
    assert_same_rows(spark.table("published").select("card_no"), [(1,)])
    publish_active_cards(spark, data_dir, name="published")
    assert_same_rows(spark.table("published").select("card_no"), [(2,)])


def test_failed_publish_preserves_existing_table(spark, tmp_path):
    location = str(tmp_path / "it's here")
    replace_table(spark.range(3), "survivor", location)
    failing_df = spark.range(9).where(
        F.isnull(F.assert_true(F.col("id") < 8, "stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        replace_table(failing_df, "survivor", location)
    assert_same_rows(spark.table("survivor"), [(0,), (1,), (2,)])
    assert replace_table(spark.range(1), "survivor", location).collect() == [(0,)]
    assert replace_table(
        spark.range(1).toDF("other"), "survivor", location
    ).columns == ["other"]


@pytest.mark.parametrize(
    "prefix", ["", "in", "in/", "in/a b", "in/[x]", "in/deep/e", "out"]
)
def test_listing_matches_literal_prefix_and_includes_empty_files(
    spark, tmp_path, prefix
):
    files = {"in/a b%20.csv": b"1", "in/[x]{y}*": b"22", "in2": b"3"}
    files |= {"in/a b#é": b"", "in/deep/er/0": b""}
    files |= {
        "in/_late/x": b"1",
        "_note": b"1",
        "in/.b": b"2",
        "in/2024-10-05T10:00.csv": b"3",
    }
    ignored_files = {f"in/_staging-{'0' * 32}/x": b"1", ".in2.crc": b"checksum"}
    root = write_objects(tmp_path / "my store", files | ignored_files)
    expected = [
        (key, len(body), body) for key, body in files.items() if key.startswith(prefix)
    ]
    actual = [
        (
            row.object_key,
            row.size_bytes,
            FileSystemCache().open(pa.scalar(row.location)).read(),
        )
        for row in list_objects_with_locations(spark, root, prefix).collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("key", ["k/{}", "k/{}/deep/0"])
def test_large_listing_is_not_truncated(spark, tmp_path, key):
    root = write_objects(tmp_path, {key.format(index): b"x" for index in range(1200)})
    assert list_objects(spark, root).count() == 1200


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3
