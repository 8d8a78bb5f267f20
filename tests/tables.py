"""Helpers for building small test warehouses. All cards, names and contacts are synthetic."""

import gzip
import io
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.operators.joins import BROADCAST_BYTES_SETTING
from stampbook.operators.skew import MIN_ROWS_SETTING, PROBE_FRACTION_SETTING
from stampbook.sources.schemas import TABLE_SCHEMAS

# Force the large-scale code paths on small tables: broadcast joins are disabled and frequent keys
# are treated as hot keys. This time zone has a DST gap in the first hour of 2024-09-08.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    PROBE_FRACTION_SETTING: "1.0",
    MIN_ROWS_SETTING: "1",
    "spark.sql.session.timeZone": "America/Santiago",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_warehouse(
    root_dir: Path, tables: dict[str, list[dict]], files_per_table: int = 1
) -> str:
    """Write each table as a Parquet directory. Omitted tables are empty, omitted columns null."""
    for table in TABLE_SCHEMAS:
        for part in range(files_per_table):
            append_file(
                str(root_dir), table, tables.get(table, [])[part::files_per_table]
            )
    return str(root_dir)


def append_file(data_dir: str, table: str, rows: list[dict]) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def purchase(
    transaction_id: int, day: date = DEFAULT_RUN_DATE, **columns: object
) -> dict:
    """Build an in-store purchase row. Defaults to an amount of 50 on card 7 at noon on load day."""
    return {
        "transaction_id": transaction_id,
        "partition_dt": day,
        "card_no": "7",
        "terminal_id": "T1",
        "transaction_date": datetime.combine(day, time(12)),
        "total_txn_value": 50.0,
        "tx_type_code": "0",
    } | columns


def make_member_tables(
    *cards: int, day: date = date(2024, 10, 1)
) -> dict[str, list[dict]]:
    """Build both member tables for cards issued and linked in the app on the given day."""
    return {
        "cards": [{"card_no": str(card), "assign_date": day} for card in cards],
        "app_members": [
            {"card_id": card, "created_at": datetime.combine(day, time(9))}
            for card in cards
        ],
    }


def make_merchant_tables(day: date = DEFAULT_RUN_DATE) -> dict[str, list[dict]]:
    """Build the participants and terminals tables for terminal T1 in outlet 10 of partner 1."""
    return {
        "participants": [
            {"participant_id": node, "parent_id": parent, "snapshot_date": day}
            for node, parent in ((1, None), (10, 1), (100, 10))
        ],
        "terminals": [
            {"terminal_id": "T1", "participant_id": 100, "snapshot_date": day}
        ],
    }


def make_landing_rows(
    objects: dict[str, bytes], modified_at: datetime = datetime(2024, 10, 1)
) -> list[dict]:
    return [
        {"object_key": key, "modified_at": modified_at, "body": body}
        for key, body in objects.items()
    ]


def to_parquet_bytes(**columns: list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_objects(root_dir: Path, objects: dict[str, bytes]) -> str:
    for key, body in objects.items():
        (root_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / key).write_bytes(body)
    return str(root_dir)


def read_visible_files(root_dir: Path) -> dict[str, bytes]:
    """Return the contents of each non-hidden file by relative path, decompressing .gz files."""
    files = {}
    for path in sorted(root_dir.rglob("*")):
        key = path.relative_to(root_dir)
        if path.is_file() and not any(part[0] in "._" for part in key.parts):
            body = path.read_bytes()
            files[str(key)] = gzip.decompress(body) if path.suffix == ".gz" else body
    return files


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
