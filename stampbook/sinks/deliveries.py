"""Export escaped CSV files with the exact file names that downstream consumers expect.

Executors write all files in a single job, followed by one rename per file.
"""

import re
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import Row, StructType

from stampbook.concurrency import run_concurrently
from stampbook.functions import ColumnOrName, as_column
from stampbook.functions.dialects import ESCAPED_DIALECT
from stampbook.functions.numbers import floor_divide
from stampbook.operators.calendar import build_calendar, list_days
from stampbook.operators.joins import Lookup
from stampbook.storage import FileStore

# This batch file is published last, so it doubles as the partition's completion marker.
MARKER_NAME = "0.csv"

# Hidden from consumers. Archives the old batches of date partitions that are now empty.
WITHDRAWN_FOLDER = "_withdrawn"

_SMALL_FILE_ROWS = 10_000


def get_date_partition_path(root: str, day: date) -> str:
    return f"{root}/year={day.year}/month={day.month}/day={day.day}"


def write_daily_files(
    df: DataFrame,
    date_col: ColumnOrName,
    start_date: date,
    end_date: date,
    target: str,
    file_name: str,
) -> list[str]:
    """Write one `<target>/<date>/<file_name>` file per date in the range and return the paths.

    Rows are partitioned by `date_col`. Dates with no rows get a header-only file.
    Existing files are replaced only after all new files are staged; nothing else under `target`
    is modified. Each date is written by a single task, so this is unsuitable for full fact tables.
    """
    spark = df.sparkSession
    headers_df = build_calendar(spark, start_date, end_date, "_day").select(
        "_day",
        F.lit(False).alias("_is_record"),
        ESCAPED_DIALECT.header(df.schema).alias("text"),
    )
    records_df = df.select(
        as_column(date_col).cast("date").alias("_day"),
        F.lit(True),
        ESCAPED_DIALECT.record(df.schema),
    ).where(F.col("_day").between(start_date, end_date))
    lines_df = (
        headers_df.union(records_df)
        .repartitionById(max((end_date - start_date).days + 1, 1), F.unix_date("_day"))
        .sortWithinPartitions(*headers_df.columns)
    )

    store = FileStore(spark, target)
    with store.staging_folder(target) as staging_dir:
        writer = lines_df.drop("_is_record").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("_day").text(f"{staging_dir}/days", lineSep="\n")
        destinations = {
            part_file: f"{target}/{part_file.split('/')[-2].removeprefix('_day=')}/{file_name}"
            for part_file in store.glob(staging_dir, "days/*/part-*")
        }
        _publish_part_files(store, destinations)
    return sorted(destinations.values())


def write_numbered_batches(
    df: DataFrame,
    schema: StructType,
    keys: DataFrame,
    start_date: date,
    end_date: date,
    root: str,
    ids_per_batch: int,
) -> list[date]:
    """Write the `schema` columns to `<root>/year=Y/month=M/day=D/N.csv`; return the dates written.

    `keys` contains only the date and ID columns of `df`. It is cheaper to compute, so it is used to
    plan the output files, and the full records are computed and shuffled only once.

    Each batch covers `ids_per_batch` consecutive IDs, which bounds the file size. Files are
    numbered by offset from the date's highest batch, so every non-empty date has a `0.csv`. That
    file is published only after the date's other files and all earlier dates are complete. Every
    partition in the range is overwritten, including stale batches; others are left untouched.
    Dates with no rows end up with no directory.
    """
    if ids_per_batch < 1:
        raise ValueError(f"The batch width must be positive, not {ids_per_batch}")
    date_col, id_col = keys.columns
    file_keys = [
        F.col(date_col).alias("date"),
        floor_divide(id_col, ids_per_batch).alias("batch"),
    ]
    assignments = _assign_write_tasks(
        sorted(keys.groupBy(*file_keys).count().collect())
    )
    if assignments:
        records_df = df.select(
            *file_keys,
            F.col(id_col).alias("id"),
            ESCAPED_DIALECT.record(schema).alias("text"),
        )
        _write_part_files(records_df, ESCAPED_DIALECT.header(schema), assignments, root)

    store = FileStore(df.sparkSession, root)
    batches_by_date = defaultdict(dict)
    for assignment in assignments:
        batches_by_date[assignment["date"]][assignment["task"]] = assignment["batch"]
    for day in list_days(start_date, end_date):
        if day in batches_by_date:
            _publish_day(
                store, get_date_partition_path(root, day), batches_by_date[day]
            )
        else:
            _withdraw_day(store, root, day)
    return sorted(batches_by_date)


def _assign_write_tasks(file_row_counts: list[Row]) -> list[dict]:
    """Assign each (`date`, `batch`) output file a `task` ID that is unique within its date.

    This lets a part file's number identify its batch. Large files get a dedicated task, while
    small files from different dates share tasks.
    """
    task_ids = {}
    small_file_counts = Counter()
    assignments = []
    for day, batch, row_count in file_row_counts:
        small_file_counts[day] += row_count < _SMALL_FILE_ROWS
        task_key = (
            small_file_counts[day] if row_count < _SMALL_FILE_ROWS else (day, batch)
        )
        assignments.append(
            {
                "date": day,
                "batch": batch,
                "task": task_ids.setdefault(task_key, len(task_ids)),
            }
        )
    return assignments


def _write_part_files(
    records_df: DataFrame, header: Column, assignments: list[dict], root: str
) -> None:
    assignments_df = records_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    routed_df = Lookup.of_rows(
        assignments_df, ["date", "batch"], len(assignments)
    ).attach(records_df, "inner")
    partition_cols = {
        "year": F.year("date"),
        "month": F.month("date"),
        "day": F.day("date"),
    }
    (
        routed_df.unionByName(
            assignments_df.withColumn("text", header).coalesce(1),
            allowMissingColumns=True,
        )
        .repartitionById(
            len({assignment["task"] for assignment in assignments}),
            F.col("task").cast("int"),
        )
        .withColumns(partition_cols | {"tie_break": F.xxhash64("text")})
        # The header row has a null ID, so it sorts first.
        .sortWithinPartitions(*partition_cols, "id", "tie_break")
        .select(*partition_cols, "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .partitionBy(*partition_cols)
        .text(root, lineSep="\n")
    )


def _publish_day(
    store: FileStore, partition_dir: str, batch_by_task: dict[int, int]
) -> None:
    part_files = {
        batch_by_task[int(re.search(r"/part-([0-9]+)[^/]*$", path).group(1))]: path
        for path in store.glob(partition_dir, "part-*")
    }
    max_batch = max(part_files)
    marker_file = part_files.pop(max_batch)
    _publish_part_files(
        store,
        {
            path: f"{partition_dir}/{max_batch - batch}.csv"
            for batch, path in part_files.items()
        },
    )
    store.publish(marker_file, f"{partition_dir}/{MARKER_NAME}")


def _withdraw_day(store: FileStore, root: str, day: date) -> None:
    """Archive a date's existing batches, marker first. They are kept as nothing replaces them."""
    partition_dir = get_date_partition_path(root, day)
    archive_dir = f"{root}/{WITHDRAWN_FOLDER}/{day}-{uuid4().hex}"
    if store.exists(f"{partition_dir}/{MARKER_NAME}"):
        store.move(f"{partition_dir}/{MARKER_NAME}", f"{archive_dir}/{MARKER_NAME}")
    if store.exists(partition_dir):
        store.move(partition_dir, f"{archive_dir}/others")


def _publish_part_files(store: FileStore, destinations: dict[str, str]) -> None:
    run_concurrently(
        store.spark,
        *[partial(store.publish, src, dst) for src, dst in destinations.items()],
    )
