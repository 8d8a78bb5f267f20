"""Single-pass file decoding inside Spark tasks.

Spark's file sources cannot read a file stored in a column, detect a codec from the content, or
reject one corrupt file as a whole. These `mapInArrow` functions cover only those cases. Their input
has a pass-through `file` column, the `content` as bytes or as a location, its `format`, and `part`
and `parts`, the split index and split count that select a Parquet file's row groups.

Files are streamed in chunks, so memory usage does not grow with file size. If decoding fails, the
file's output ends with a row that holds the `error`.
"""

import csv
import gzip
import io
import json
import sys
from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from stampbook.sources.stores import FileSystemCache

TEXT, GZIP, PARQUET = "text", "gzip", "parquet"
MAGIC_BYTES = {GZIP: b"\x1f\x8b", PARQUET: b"PAR1"}

RECORDS_PER_CHUNK = 5_000
MAX_FIELD_SIZE = 2**31 - 1
_BATCH_BYTES = 8 << 20

_FIELD_LIST_TYPE = pa.list_(pa.string())
TEXT_CHUNK_TYPE = pa.struct(
    {"header": _FIELD_LIST_TYPE, "records": pa.list_(_FIELD_LIST_TYPE)}
)
FOOTER_COLUMN_TYPE = pa.struct(
    {"position": pa.int32(), "name": pa.string(), "type": pa.binary()}
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchIterator = Iterator[pa.RecordBatch]
Decoder = Callable[[pa.NativeFile, str, slice], Iterator[pa.StructArray]]


def decode_files(
    batches: BatchIterator, decoder: Decoder, kind: pa.StructType
) -> BatchIterator:
    """Yield batches of `file`, its detected `format`, each decoded `value`, and any `error`.

    A `format` such as `gzip|text` resolves to the first candidate whose magic bytes match the
    file, falling back to the last one.
    """
    fs_cache = FileSystemCache()
    for batch in batches:
        pending, pending_bytes = [], 0
        for index in range(len(batch)):
            for chunk in _decode_file(fs_cache, batch, index, decoder, kind):
                pending.append((index, *chunk))
                pending_bytes += chunk[1].nbytes
                if pending_bytes > _BATCH_BYTES:
                    yield _build_record_batch(batch, pending)
                    pending, pending_bytes = [], 0
        if pending:
            yield _build_record_batch(batch, pending)


def text_chunks(
    names: Collection[str] | None, file: pa.NativeFile, file_format: str, part: slice
) -> Iterator[pa.StructArray]:
    """Yield one or more `TEXT_CHUNK_TYPE` structs of up to `RECORDS_PER_CHUNK` records each.

    For Parquet files, only the columns in `names` are read.
    """
    if file_format == PARQUET and file.size():
        chunks = _read_parquet_as_text(pq.ParquetFile(file), names, part)
    else:
        chunks = _read_csv_as_text(gzip.open(file) if file_format == GZIP else file)
    for header, records in chunks:
        nested_records = pa.ListArray.from_arrays([0, len(records)], records)
        columns = [pa.array([header], _FIELD_LIST_TYPE), nested_records]
        yield pa.StructArray.from_arrays(columns, fields=list(TEXT_CHUNK_TYPE))


def footer_columns(
    file: pa.NativeFile, _format: str, _part: slice
) -> Iterator[pa.StructArray]:
    """Yield a `FOOTER_COLUMN_TYPE` struct per Parquet column, with its serialised Arrow type."""
    fields = pq.ParquetFile(file).schema_arrow if file.size() else []
    types = [
        pa.schema({"": to_spark_compatible_type(field.type)}).serialize()
        for field in fields
    ]
    columns = [
        (i + 1, field.name, types[i].to_pybytes()) for i, field in enumerate(fields)
    ]
    yield pa.array(columns, FOOTER_COLUMN_TYPE)


def typed_rows(
    slots: dict[tuple[str, pa.DataType], str],
    kind: pa.StructType,
    file: pa.NativeFile,
    _format: str,
    part: slice,
) -> Iterator[pa.StructArray]:
    """Yield Parquet rows as structs of type `kind`, using `slots` to map columns to fields."""
    for batch in (
        _iter_parquet_batches(pq.ParquetFile(file), None, part) if file.size() else ()
    ):
        fields = {field.name: pa.nulls(len(batch), field.type) for field in kind}
        for name, column in zip(batch.schema.names, batch.columns):
            slot = slots[name, to_spark_compatible_type(column.type)]
            # The unsafe cast only loses nanosecond precision, which Spark does not support.
            compatible_column = column.cast(
                to_spark_compatible_type(column.type), safe=False
            )
            fields[slot] = compatible_column.cast(kind.field(slot).type)
        yield pa.StructArray.from_arrays(list(fields.values()), fields=list(kind))


def to_spark_compatible_type(kind: pa.DataType) -> pa.DataType:
    """Return the closest Arrow type that Spark supports."""
    types = pa.types
    if isinstance(kind, pa.BaseExtensionType):
        return to_spark_compatible_type(kind.storage_type)
    if types.is_dictionary(kind):
        return to_spark_compatible_type(kind.value_type)
    if types.is_struct(kind):
        return pa.struct(
            [(field.name, to_spark_compatible_type(field.type)) for field in kind]
        )
    if types.is_map(kind):
        return pa.map_(
            to_spark_compatible_type(kind.key_type),
            to_spark_compatible_type(kind.item_type),
        )
    if types.is_nested(kind):
        return pa.list_(to_spark_compatible_type(kind.value_type))
    if types.is_timestamp(kind):
        return pa.timestamp("us", kind.tz and "UTC")
    if types.is_unsigned_integer(kind):
        return pa.decimal128(20) if kind.bit_width == 64 else pa.int64()
    if types.is_decimal(kind):
        return (
            pa.decimal128(kind.precision, kind.scale)
            if kind.precision <= 38
            else pa.string()
        )
    if types.is_floating(kind):
        return pa.float64() if kind.bit_width == 64 else pa.float32()
    if types.is_date(kind):
        return pa.date32()
    if kind in (pa.binary(), pa.large_binary()) or types.is_fixed_size_binary(kind):
        return pa.binary()
    is_supported = (
        types.is_signed_integer(kind) or types.is_boolean(kind) or types.is_null(kind)
    )
    return kind if is_supported else pa.string()


def _decode_file(
    fs_cache: FileSystemCache,
    batch: pa.RecordBatch,
    index: int,
    decoder: Decoder,
    kind: pa.StructType,
) -> Iterator[tuple[str, pa.StructArray, str | None]]:
    """Yield a file's decoded chunks as `(format, values, error)` tuples.

    Failure to open the file is a storage error, so it fails the task instead of yielding an error.
    """
    part = slice(batch["part"][index].as_py(), None, batch["parts"][index].as_py())
    with fs_cache.open(batch["content"][index]) as file:
        magic = file.read(4)
        candidates = batch["format"][index].as_py().split("|")
        detected = (
            fmt for fmt in candidates[:-1] if magic.startswith(MAGIC_BYTES[fmt])
        )
        file_format = next(detected, candidates[-1])
        file.seek(0)
        try:
            for values in decoder(file, file_format, part):
                yield file_format, values, None
        except Exception as error:
            yield file_format, pa.nulls(1, kind), f"{type(error).__name__}: {error}"


def _build_record_batch(batch: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
    file_indices, formats, values, errors = zip(*chunks)
    chunk_indices = np.repeat(np.arange(len(chunks)), [len(value) for value in values])
    return pa.record_batch(
        {
            "file": batch["file"].take(np.array(file_indices)[chunk_indices]),
            "format": pa.array(formats).take(chunk_indices),
            "value": pa.concat_arrays(values),
            "error": pa.array(errors, pa.string()).take(chunk_indices),
        }
    )


def _read_csv_as_text(stream: io.IOBase) -> Iterator[tuple[list[str], pa.ListArray]]:
    csv.field_size_limit(MAX_FIELD_SIZE)
    rows = filter(None, csv.reader(io.TextIOWrapper(stream, "utf-8-sig", newline="")))
    header = next(rows, [])
    yield header, pa.array(list(islice(rows, RECORDS_PER_CHUNK)), _FIELD_LIST_TYPE)
    while records := list(islice(rows, RECORDS_PER_CHUNK)):
        yield header, pa.array(records, _FIELD_LIST_TYPE)


def _read_parquet_as_text(
    file: pq.ParquetFile, names: Collection[str] | None, part: slice
) -> Iterator[tuple[list[str], pa.ListArray]]:
    header = [
        name for name in file.schema_arrow.names if names is None or name in names
    ]
    yield header, pa.array([], _FIELD_LIST_TYPE)
    # If no columns are selected, read them all to verify that the file is readable.
    for batch in _iter_parquet_batches(file, list(dict.fromkeys(header)) or None, part):
        projected = batch if header else batch.select([])
        cells = pa.concat_arrays(
            [pa.array([], pa.string()), *map(_cast_to_string, projected.columns)]
        )
        row_major_indices = (
            np.arange(len(cells)).reshape(projected.num_columns, len(batch)).T.ravel()
        )
        offsets = pa.array(
            np.arange(len(batch) + 1) * projected.num_columns, pa.int32()
        )
        yield projected.schema.names, pa.ListArray.from_arrays(
            offsets, cells.take(row_major_indices)
        )


def _iter_parquet_batches(
    file: pq.ParquetFile, columns: list[str] | None, part: slice
) -> BatchIterator:
    row_groups = range(file.num_row_groups)[part]
    return (
        file.iter_batches(RECORDS_PER_CHUNK, row_groups, columns, use_threads=False)
        if row_groups
        else ()
    )


def _cast_to_string(column: pa.Array) -> pa.Array:
    """Cast to string, decoding bytes as UTF-8. Nested values, which Arrow cannot cast, become JSON."""
    if not pa.types.is_nested(column.type):
        return column.cast(pa.string())
    to_json = partial(
        json.dumps, default=str, ensure_ascii=False, separators=(",", ":")
    )
    return pa.array(
        [None if v is None else to_json(v) for v in column.to_pylist()], pa.string()
    )
