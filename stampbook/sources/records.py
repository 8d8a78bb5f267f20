"""Parse a DataFrame of files into one DataFrame of records, aligning columns by name.

The input has an `object_key`, `size_bytes`, a `format`, and either the `body` or a `location`.
Each file is decoded once, materialised in the shared folder, and accepted or rejected as a whole.
Every record includes its file's `object_key` and any other input columns that the caller requests.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    Row,
    StringType,
)
from pyspark.sql.pandas.types import from_arrow_type

from stampbook.functions import ColumnOrName
from stampbook.functions.numbers import is_integer, number, total, whole_number
from stampbook.functions.text import padded
from stampbook.operators.joins import Lookup
from stampbook.sources import decoding
from stampbook.sources.decoding import GZIP, PARQUET, TEXT
from stampbook.storage import materialize_with_count

# Partners' `.csv.zip` files are gzip streams, despite their name.
SUFFIX_FORMATS = {".csv": TEXT, ".csv.gz": GZIP, ".csv.zip": GZIP, ".parquet": PARQUET}

# Formats that are detected from a file's magic bytes.
ANY_CSV = f"{GZIP}|{TEXT}"
ANY_FORMAT = f"{PARQUET}|{ANY_CSV}"

# More distinct column names than this usually means that the files have no headers.
MAX_COLUMNS = 10_000

# Target bytes per task when reading from storage, and the estimated cost of opening a file.
TASK_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 256 << 10

# A double represents any integer of up to this many digits exactly.
_MAX_EXACT_DOUBLE_DIGITS = 15

KEY_COLUMNS = ("object_key",)


class InferredColumn(NamedTuple):
    """A column's type in some files. `is_long` flags integers that may lose precision as doubles."""

    first_seen: tuple[str, int]
    name: str
    kind: DataType
    is_long: bool


def infer_format_from_suffix(key: ColumnOrName = "object_key") -> Column:
    """Return the format implied by the key's case-sensitive suffix, or null if it is unknown."""
    return F.coalesce(
        *[
            F.when(F.endswith(key, F.lit(suffix)), fmt)
            for suffix, fmt in SUFFIX_FORMATS.items()
        ]
    )


@dataclass(frozen=True)
class TextFiles:
    """Files of any format decoded to string fields, with failures listed in `undecodable`."""

    chunks: DataFrame
    undecodable: DataFrame

    @classmethod
    def decode(
        cls, files_df: DataFrame, names: Sequence[str] | None = None
    ) -> "TextFiles":
        """Decode files as text. If `names` is given, only those Parquet columns are read."""
        decoder = partial(decoding.text_chunks, names)
        return cls(
            *_split_decode_errors(
                _run_decoder(files_df, decoder, decoding.TEXT_CHUNK_TYPE)
            )
        )

    def with_file_column(self, name: str, value: Column) -> "TextFiles":
        """Add a file-level column for records to include. It may reference the detected `format`."""
        file_struct = F.col("file").withField(name, value)
        return TextFiles(self.chunks.withColumn("file", file_struct), self.undecodable)

    def records(
        self, types: dict[str, DataType], file_columns: Sequence[str] = KEY_COLUMNS
    ) -> DataFrame:
        """Return one row per record. Missing fields, invalid values and empty CSV fields are null."""
        parsers = {LongType(): whole_number, DoubleType(): number}

        def parse_field(text: Column, kind: DataType) -> Column:
            if not isinstance(kind, AtomicType):
                return F.from_json(text, kind)
            return parsers[kind](text) if kind in parsers else text.try_cast(kind)

        # Resolve column positions once per chunk rather than once per record.
        positions = [
            F.array_position("value.header", name).cast("int") - 1 for name in types
        ]
        fields = F.transform(
            "positions",
            lambda position: _nullify_empty_csv_field(F.get("record", position)),
        )
        columns = [
            parse_field(F.get("fields", i), data_type)
            for i, data_type in enumerate(types.values())
        ]
        passthrough_columns = [name for name in file_columns if name not in types]
        return (
            self.chunks.withColumn("positions", F.array(*positions).cast("array<int>"))
            .withColumn("record", F.explode("value.records"))
            .select("file", fields.alias("fields"))
            .select(*[F.col("file")[name] for name in passthrough_columns], *columns)
            .toDF(*passthrough_columns, *types)
        )

    def column_profiles(self) -> DataFrame:
        """Return one row per file and header position, with the narrowest type that fits its values.

        An all-null column has the type `empty`. A header-only file has zero counts.
        """
        widest_rank = F.max(
            F.array_position(F.lit(["bigint", "double", "string"]), F.col("kind"))
        )
        inferred_type = F.get(
            F.lit(["empty", "bigint", "double", "string"]),
            F.coalesce(widest_rank, F.lit(0)),
        )
        return (
            self._cells()
            .groupBy("object_key", "position", "column_name", "kind")
            .agg(F.count("record").alias("records"))
            .groupBy("object_key", "position", "column_name")
            .agg(
                inferred_type.alias("inferred_type"),
                F.sum("records").alias("record_count"),
                total(F.when(F.isnull("kind"), F.col("records"))).alias("null_count"),
            )
        )

    def found_columns(self, max_columns: int | None) -> list[InferredColumn]:
        is_long = F.col("text").rlike(
            padded(f"[+-]?[0-9]{{{_MAX_EXACT_DOUBLE_DIGITS + 1},}}")
        )
        columns_df = (
            self._cells()
            .groupBy("object_key", "position", "column_name", "kind")
            .agg(F.bool_or(is_long).alias("is_long"))
            .groupBy("column_name")
            .agg(_first_occurrence(), F.collect_set("kind"), F.bool_or("is_long"))
        )
        spark_types = {
            "bigint": LongType(),
            "double": DoubleType(),
            "string": StringType(),
        }
        return [
            InferredColumn(
                tuple(first_seen),
                name,
                spark_types.get(type_name, NullType()),
                bool(has_long),
            )
            for name, first_seen, type_names, has_long in _collect_columns_with_limit(
                columns_df, max_columns
            )
            for type_name in type_names or [None]
        ]

    def _cells(self) -> DataFrame:
        cell_type = (
            F.when(is_integer("text"), "bigint")
            .when(F.isnotnull(number("text")), "double")
            .when(F.isnotnull("text"), "string")
        )
        return (
            self.chunks.select("file.object_key", "format", "value.*")
            .withColumn("record", F.explode_outer("records"))
            .select("*", F.posexplode("header").alias("index", "column_name"))
            .withColumn("text", _nullify_empty_csv_field(F.get("record", "index")))
            .withColumns({"position": F.col("index") + 1, "kind": cell_type})
        )


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet files decoded with their native types, with failures listed in `undecodable`.

    `rows` has one struct field (a slot) for each type that a column has across the files.
    """

    rows: DataFrame
    undecodable: DataFrame
    slots: dict[str, InferredColumn]

    @classmethod
    def decode(
        cls, files_df: DataFrame, max_columns: int | None = MAX_COLUMNS
    ) -> "ParquetFiles":
        """Discover the schema from the footers, then decode the rows without leaving Arrow."""
        footers_df = _run_decoder(
            files_df, decoding.footer_columns, decoding.FOOTER_COLUMN_TYPE, split=False
        )
        columns_df = (
            footers_df.where(F.isnull("error"))
            .select("file.object_key", "value.*")
            .groupBy("name")
            .agg(_first_occurrence(), F.sort_array(F.collect_set("type")))
        )
        slots = {}
        slot_by_column = {}
        fields = {"unused": pa.bool_()}
        for name, first_seen, serialised_types in _collect_columns_with_limit(
            columns_df, max_columns
        ):
            arrow_types = [
                pa.ipc.read_schema(pa.py_buffer(raw)).types[0]
                for raw in serialised_types
            ]
            for arrow_type, unified_type in zip(
                arrow_types, _try_unify_types(arrow_types)
            ):
                slot = slot_by_column.get((name, unified_type), f"slot_{len(slots)}")
                slot_by_column[name, arrow_type] = slot_by_column[
                    name, unified_type
                ] = slot
                fields[slot] = (
                    pa.string() if unified_type == pa.null() else unified_type
                )
                slots[slot] = InferredColumn(
                    tuple(first_seen), name, _to_spark_type(unified_type), False
                )
        row_type = pa.struct(fields)
        decoded_df = _run_decoder(
            files_df, partial(decoding.typed_rows, slot_by_column, row_type), row_type
        )
        return cls(*_split_decode_errors(decoded_df), slots)

    def records(
        self, types: dict[str, DataType], file_columns: Sequence[str] = KEY_COLUMNS
    ) -> DataFrame:
        """Return one row per record. Columns missing from a record's file are null."""
        variants = defaultdict(list)
        for slot, column in self.slots.items():
            if column.kind != NullType():
                value = F.col("value")[slot]
                target_type = types[column.name]
                needs_json = target_type != column.kind and not isinstance(
                    column.kind, AtomicType
                )
                variants[column.name].append(
                    F.to_json(value) if needs_json else value.cast(target_type)
                )
        columns = [
            F.coalesce(*variants[name], F.lit(None).cast(types[name])) for name in types
        ]
        passthrough_columns = [name for name in file_columns if name not in types]
        return self.rows.select(
            *[F.col("file")[n] for n in passthrough_columns], *columns
        ).toDF(*passthrough_columns, *types)

    def found_columns(self, _max_columns: int | None) -> list[InferredColumn]:
        bigint_slots = [
            slot for slot, column in self.slots.items() if column.kind == LongType()
        ]
        limit = 10**_MAX_EXACT_DOUBLE_DIGITS - 1
        range_checks = [
            F.bool_or(~F.col("value")[slot].between(-limit, limit))
            for slot in bigint_slots
        ]
        is_long = (
            dict(zip(bigint_slots, self.rows.agg(*range_checks).first()))
            if bigint_slots
            else {}
        )
        return [
            column._replace(is_long=bool(is_long.get(slot)))
            for slot, column in self.slots.items()
        ]


def read_with_inferred_schema(
    *sources: TextFiles | ParquetFiles, max_columns: int | None = MAX_COLUMNS
) -> DataFrame:
    """Read all records with a merged schema, using lossless types and first-seen column order.

    Mixed numeric types widen to double unless an integer could lose precision, and any other mix
    becomes string. More than `max_columns` column names raise `ValueError`; None disables the limit.
    """
    columns_by_name = defaultdict(list)
    inferred_columns = [
        column for source in sources for column in source.found_columns(max_columns)
    ]
    for column in sorted(inferred_columns, key=lambda column: column.first_seen):
        columns_by_name[column.name].append(column)
    types = {
        name: _find_common_type(columns) for name, columns in columns_by_name.items()
    }
    return reduce(DataFrame.union, [source.records(types) for source in sources])


def count_records_per_file(files_df: DataFrame) -> DataFrame:
    """Return each file's columns with its detected `format` and `record_count` (null if corrupt)."""
    chunks_df = _run_decoder(
        files_df, partial(decoding.text_chunks, ()), decoding.TEXT_CHUNK_TYPE
    )
    record_count = F.when(F.count("error") == 0, F.sum(F.array_size("value.records")))
    counts_df = chunks_df.groupBy("file", "format").agg(
        record_count.alias("record_count")
    )
    return counts_df.select("file.*", "format", "record_count")


def _run_decoder(
    files_df: DataFrame,
    decoder: decoding.Decoder,
    kind: pa.StructType,
    split: bool = True,
) -> DataFrame:
    """Apply `decoder` to each file.

    Files read from a `location` are repartitioned based on their total size. With `split`, large
    Parquet files among them are split by row group.
    """
    content_col = "location" if "location" in files_df.columns else "body"
    is_splittable = F.lit(split and content_col == "location") & (
        F.col("format") == PARQUET
    )
    num_splits = F.when(
        is_splittable, F.floor(F.col("size_bytes") / TASK_BYTES) + 1
    ).otherwise(1)
    splits_df = files_df.select(
        F.struct(*files_df.drop(content_col, "format").columns).alias("file"),
        F.col(content_col).alias("content"),
        "format",
        num_splits.alias("parts"),
        F.explode(F.sequence(F.lit(0), num_splits - 1)).alias("part"),
    )
    if content_col == "location":
        (total_bytes,) = files_df.agg(
            total(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)
        ).first()
        splits_df = splits_df.repartition(
            total_bytes // TASK_BYTES + 1, "content", "part"
        )
    schema = splits_df.select("file", "format").schema.add(
        "value", _to_spark_type(kind)
    )
    return splits_df.mapInArrow(
        lambda batches: decoding.decode_files(batches, decoder, kind),
        schema.add("error", "string"),
    )


def _split_decode_errors(decoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of fully decoded files, and the key and error of each file that failed."""
    has_error = F.isnotnull("error")
    rows_df, error_count = materialize_with_count(decoded_df, has_error)
    undecodable_df = (
        rows_df.where(has_error)
        .groupBy("file.object_key")
        .agg(F.min("error").alias("error"))
    )
    if error_count:
        failed_files = Lookup.measure(
            undecodable_df.select(*KEY_COLUMNS),
            KEY_COLUMNS,
            rows_df.where(has_error).select("file"),
        )
        keyed_df = rows_df.select("*", "file.object_key")
        rows_df = failed_files.attach(keyed_df, "left_anti").drop(*KEY_COLUMNS)
    return rows_df, undecodable_df


def _nullify_empty_csv_field(field: Column) -> Column:
    return F.when((field != "") | (F.col("format") == PARQUET), field)


def _first_occurrence() -> Column:
    return F.min(F.struct("object_key", "position"))


def _collect_columns_with_limit(
    columns_df: DataFrame, max_columns: int | None
) -> list[Row]:
    rows = (
        columns_df if max_columns is None else columns_df.limit(max_columns + 1)
    ).collect()
    if max_columns is not None and len(rows) > max_columns:
        raise ValueError(
            f"The files name more than max_columns={max_columns} different columns"
        )
    return rows


def _try_unify_types(arrow_types: list[pa.DataType]) -> list[pa.DataType]:
    """Unify evolved types, such as structs with added fields or widened decimals, if possible."""
    if all(map(pa.types.is_nested, arrow_types)) or all(
        map(pa.types.is_decimal, arrow_types)
    ):
        schemas = [pa.schema({"": arrow_type}) for arrow_type in arrow_types]
        try:
            unified_type = pa.unify_schemas(
                schemas, promote_options="permissive"
            ).types[0]
        except pa.ArrowException:
            return arrow_types
        return [decoding.to_spark_compatible_type(unified_type)] * len(arrow_types)
    return arrow_types


def _to_spark_type(kind: pa.DataType) -> DataType:
    return from_arrow_type(kind, prefer_timestamp_ntz=True)


def _find_common_type(columns: list[InferredColumn]) -> DataType:
    types = {column.kind for column in columns} - {NullType()}
    all_numeric = all(
        isinstance(t, (IntegralType, FloatType, DoubleType)) for t in types
    )
    all_integral = all(isinstance(t, IntegralType) for t in types)
    if not types or (not all_integral and any(column.is_long for column in columns)):
        return StringType()
    if len(types) == 1:
        return types.pop()
    return LongType() if all_integral else DoubleType() if all_numeric else StringType()
