"""Test that streaming jobs produce the same output regardless of batching or restarts."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stampbook.catalogue import discover_jobs
from stampbook.definitions import load_sql_definition
from stampbook.sinks.incremental import IncrementalTable
from stampbook.streaming import feeds as feed_module
from stampbook.streaming.feeds import FeedOptions
from stampbook.streaming.ingest import stream_landing_files, stream_txn_ingest
from stampbook.streaming.members import stream_contact_upsert, stream_points_balance
from tests.comparison import assert_matches_sql, assert_same_rows, get_query_plan
from tests.odd_rows import generate_edge_case_tables
from tests.tables import append_file, purchase, write_objects

SOURCE_TABLES_BY_JOB = {
    "stream_txn_ingest": ["txn"],
    "stream_transaction_export": ["txn"],
    "stream_first_purchase": ["txn"],
    "stream_points_balance": ["txn"],
    "stream_card_visits": ["txn"],
    "stream_partner_hourly": ["txn"],
    "stream_header_line_match": ["txn", "txn_detail"],
    "stream_contact_upsert": ["contacts"],
}


def delete_last_commits(target: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after writing batch output."""
    for commits_dir in target.glob("checkpoints/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash_and_restart(spark, warehouse, job, source_tables, target):
    """Run the job on a third of the edge-case rows, simulate a crash, then restart.

    The remaining rows arrive as two more batches.
    """
    tables = generate_edge_case_tables()
    batches_by_table = {}
    for table in source_tables:
        random.Random(table).shuffle(tables[table])
        batches_by_table[table] = [tables[table][i::3] for i in range(3)]
    data_dir = warehouse(
        **tables | {table: batches[0] for table, batches in batches_by_table.items()}
    )
    options = {"target": str(target), "feed": FeedOptions(files_per_batch=1)}
    job(spark, data_dir, **options)
    delete_last_commits(target)
    for table, batches in batches_by_table.items():
        for rows in batches[1:]:
            append_file(data_dir, table, rows)
    return job(spark, data_dir, **options), data_dir


@pytest.mark.parametrize("name", SOURCE_TABLES_BY_JOB)
def test_restart_does_not_lose_or_duplicate_rows(spark, warehouse, tmp_path, name):
    job = discover_jobs()[name]
    result_df, data_dir = run_with_crash_and_restart(
        spark, warehouse, job, SOURCE_TABLES_BY_JOB[name], tmp_path
    )
    assert_matches_sql(result_df, data_dir, load_sql_definition(job))


def test_long_running_stream_compacts_batches(spark, warehouse, tmp_path):
    data_dir = warehouse()
    for transaction_id in range(17):
        append_file(
            data_dir,
            "txn",
            [purchase(n, std_points_value=1.0) for n in (0, transaction_id)],
        )
    options = {"target": str(tmp_path), "feed": FeedOptions(files_per_batch=1)}
    balances_df = stream_points_balance(spark, data_dir, **options)
    assert_same_rows(balances_df, [(7, 17.0, 0.0, 17.0, 17, 16)])
    assert len({file.split("/")[-2] for file in balances_df.inputFiles()}) == 3


def test_existing_table_without_checkpoint_is_rejected(spark, odd_dir, tmp_path):
    feed_options = FeedOptions(files_per_batch=1)
    stream_contact_upsert(
        spark, odd_dir, target=str(tmp_path / "old"), feed=feed_options
    )
    shutil.copytree(tmp_path / "old" / "table", tmp_path / "new" / "table")
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        stream_contact_upsert(
            spark, odd_dir, target=str(tmp_path / "new"), feed=feed_options
        )


@pytest.mark.parametrize("kept", [["table"], ["table", "seen"]])
def test_new_checkpoint_is_rejected_even_after_single_batch(
    spark, warehouse, tmp_path, kept
):
    data_dir = warehouse(txn=[purchase(1, std_points_value=1.0)])
    stream_points_balance(spark, data_dir, target=str(tmp_path / "old"))
    for dir_name in kept:
        shutil.copytree(tmp_path / "old" / dir_name, tmp_path / "new" / dir_name)
    append_file(data_dir, "txn", [purchase(2, std_points_value=10.0)])
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        stream_points_balance(spark, data_dir, target=str(tmp_path / "new"))


def test_crash_before_seen_ids_commit_does_not_double_count(
    spark, warehouse, tmp_path, monkeypatch
):
    data_dir = warehouse(txn=[purchase(1, std_points_value=1.0)])
    original_commit = IncrementalTable.commit

    def fail_on_seen_ids_commit(table, df, version):
        if table.path.endswith("seen"):
            raise InterruptedError
        return original_commit(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "commit", fail_on_seen_ids_commit)
        stream_points_balance(spark, data_dir, target=str(tmp_path))
    append_file(
        data_dir, "txn", [purchase(n, std_points_value=10.0 ** (n - 1)) for n in (1, 2)]
    )
    balances_df = stream_points_balance(spark, data_dir, target=str(tmp_path))
    assert_same_rows(balances_df.select("balance"), [(11.0,)])


def test_deduplication_uses_partial_aggregation_in_jvm_before_shuffle(
    spark, warehouse, monkeypatch
):
    plans = []
    original_materialize = feed_module.materialize

    def capture_plan(df, *args):
        plans.append(get_query_plan(df).split("\n\n")[0])
        return original_materialize(df, *args)

    monkeypatch.setattr(feed_module, "materialize", capture_plan)
    assert stream_txn_ingest(spark, warehouse(txn=[purchase(1)] * 5000)).count() == 1
    (plan,) = plans
    assert "HashAggregate" in plan.split("Exchange")[1] and "Arrow" not in plan


def test_polling_stream_processes_files_added_while_running(spark, warehouse):
    data_dir = warehouse(txn=[purchase(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_points_balance, spark, data_dir, feed=FeedOptions(poll_seconds=1)
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                append_file(data_dir, "txn", [purchase(1), purchase(2)])
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result().select("card_no", "transactions"), [(7, 2)])


def test_each_landing_file_is_loaded_or_reported_exactly_once(
    spark, warehouse, tmp_path
):
    source_tables = ["landing_files"]
    manifest_df, _ = run_with_crash_and_restart(
        spark, warehouse, stream_landing_files, source_tables, tmp_path
    )
    same_content_keys = [
        "inbox/a b.csv",
        "inbox/zipped.csv.gz",
        "inbox_resent/again.csv.zip",
    ]
    single_row_entries = [
        ("inbox/marked.csv", 1, 0, 1),
        ("inbox/typed.parquet", 1, 0, 0),
    ]
    assert_same_rows(
        manifest_df, [(key, 3, 2, 2) for key in same_content_keys] + single_row_entries
    )
    undecodable_df = spark.read.parquet(str(tmp_path / "undecodable")).select(
        "object_key"
    )
    assert_same_rows(
        undecodable_df,
        [("inbox/cut.csv.gz",), ("inbox/cut.parquet",), ("inbox/latin.csv",)],
    )


def test_directory_source_picks_up_files_with_old_modification_times(
    spark, empty_dir, tmp_path
):
    options = {"store": str(tmp_path / "store"), "target": str(tmp_path / "target")}
    write_objects(
        tmp_path / "store",
        dict.fromkeys(["inbox/a b.csv", "other.csv"], b"amount\n1\n"),
    )
    stream_landing_files(spark, empty_dir, **options)
    write_objects(tmp_path / "store", {"inbox_resent/_old.csv": b"amount\n1\nx\n"})
    os.utime(tmp_path / "store" / "inbox_resent" / "_old.csv", (1e9, 1e9))
    manifest_df = stream_landing_files(spark, empty_dir, **options)
    assert_same_rows(
        manifest_df, [("inbox/a b.csv", 1, 0, 0), ("inbox_resent/_old.csv", 2, 0, 1)]
    )


def test_every_transaction_is_ingested_or_quarantined(spark, warehouse, tmp_path):
    txn = [purchase(1), purchase(2, card_no=None), purchase(3, card_no="7x")]
    clean_df = stream_txn_ingest(spark, warehouse(txn=txn * 2), target=str(tmp_path))
    assert_same_rows(clean_df.select("transaction_id", "card_no"), [(1, 7), (2, None)])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine_df.select("transaction_id", "card_no"), [(3, "7x")])
    assert (tmp_path / "clean" / "partition_dt=2024-10-05").is_dir()
    assert not spark.streams.active


def test_directory_source_supports_polling(spark, empty_dir, tmp_path):
    store = write_objects(tmp_path, {"inbox/.a.csv": b"amount\n1\n"})
    options = {"store": store, "feed": FeedOptions(poll_seconds=1)}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_landing_files, spark, empty_dir, **options)
        while not future.done():
            for query in spark.streams.active:
                if query.lastProgress:
                    query.stop()
            time.sleep(0.1)
    assert_same_rows(future.result(), [("inbox/.a.csv", 1, 0, 0)])
