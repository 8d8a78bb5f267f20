"""Readers for the two CSV dialects: standard quoting, and backslash escapes without quoting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from stampbook.functions.dialects import ESCAPED_DIALECT, CsvDialect
from stampbook.functions.escaping import split_fields, unescape_field
from stampbook.operators.windows import with_running_totals

# Quotes are escaped by doubling, backslashes are literal, and whitespace and microseconds are kept.
QUOTED_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Files up to this size are split into records in memory. Gzip is assumed to expand five times.
MAX_WHOLE_FILE_BYTES = 48 * 1024 * 1024
GZIP_COMPRESSION_RATIO = 5

# Running totals over larger files are computed in slices of 2^16 lines.
_SLICE_BITS = 16


def read_quoted_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read plain or gzipped files that share one header. Without a `schema`, types are inferred.

    A mismatched header or a malformed record fails the read.
    """
    reader = spark.read.options(
        **QUOTED_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(path, schema, inferSchema=schema is None, mode="FAILFAST")


def read_escaped_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    dialect: CsvDialect = ESCAPED_DIALECT,
) -> DataFrame:
    """Return the `file_path` and raw, still escaped text of each `record`, excluding headers.

    A record may span multiple lines, so files cannot simply be read line by line. Small files are
    split in memory without a shuffle. Records of larger files are reassembled in parallel.
    """
    compression_ratio = F.when(
        F.col("_metadata.file_name").endswith(".gz"), GZIP_COMPRESSION_RATIO
    ).otherwise(1)
    is_small_file = F.col("_metadata.file_size") * compression_ratio <= whole_file_bytes
    numbered_records = F.posexplode(dialect.split_records("value")).alias(
        "number", "record"
    )
    records_df = spark.read.text(paths, wholetext=True).where(is_small_file)
    records_df = records_df.select("_metadata.file_path", numbered_records)
    lines_df = spark.read.text(paths, lineSep="\n").where(~is_small_file)
    if not lines_df.isEmpty():
        records_df = records_df.unionByName(
            _reassemble_multiline_records(lines_df, dialect)
        )
    return records_df.where(F.col("number") > 0).drop("number")


def _reassemble_multiline_records(
    lines_df: DataFrame, dialect: CsvDialect
) -> DataFrame:
    """Group lines by the number of records that end before them, and concatenate each group."""
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    lines_df = lines_df.select(
        "_metadata.file_path", line_position.alias("place"), "value"
    )

    def with_file_running_totals(df: DataFrame, **totals: Column) -> DataFrame:
        slice_key = F.struct(
            "place.file_block_start", F.shiftright("place.row", _SLICE_BITS)
        )
        return with_running_totals(df, ["file_path"], ["place"], slice_key, totals)

    length = F.length("value")
    if dialect.quoting == "none":
        escape_or_quote_count = length - F.length(
            F.rtrim("value", F.lit(dialect.escape))
        )
    else:
        lines_df = with_file_running_totals(
            lines_df, quotes=length - F.length(F.replace("value", F.lit(dialect.quote)))
        )
        escape_or_quote_count = F.col("quotes")
    ends_record = 1 - escape_or_quote_count % 2
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    return (
        with_file_running_totals(lines_df, ended=ends_record)
        .groupBy("file_path", (F.col("ended") - ends_record).alias("number"))
        .agg(F.array_join(sorted_lines["value"], "\n").alias("record"))
    )


def parse_escaped_fields(fields_col: str, schema: StructType) -> list[Column]:
    """Parse an array of escaped fields into the columns of `schema`. Invalid values become null."""

    def parse_field(text: Column, data_type: DataType) -> Column:
        is_nested = isinstance(data_type, (StructType, ArrayType, MapType))
        return F.from_json(text, data_type) if is_nested else text.try_cast(data_type)

    return [
        parse_field(unescape_field(F.get(fields_col, index)), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]


def read_escaped_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    with_paths: bool = False,
) -> DataFrame:
    """Read `write_escaped_csv` output, optionally with `file_path`. Empty strings become null."""
    fields_df = read_escaped_records(spark, paths).withColumn(
        "fields", split_fields("record")
    )
    return fields_df.select(
        *parse_escaped_fields("fields", schema), *(["file_path"] if with_paths else [])
    )
