"""Build nested purchase documents and render them in the export schema."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.concurrency import run_concurrently
from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.escaping import (
    escape_quotes,
    to_compact_json,
    with_shortest_doubles,
)
from stampbook.functions.numbers import format_code, or_zero
from stampbook.functions.text import strip
from stampbook.operators.id_sets import IdRanges, is_in_dense_block, prefilter_by_keys
from stampbook.operators.joins import Lookup
from stampbook.operators.skew import (
    TASK_PARTS,
    get_rows_per_task,
    estimate_num_partitions,
)
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.transactions import is_purchase, purchases, parse_line_columns
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse, filter_by_id_range

# The downstream consumer's identifiers for this feed and its source system.
FEED = "issue"
GATEWAY_ID = 1

EXPORT_SCHEMA = (
    StructType()
    .add("cardId", "long")
    .add("user", "string")
    .add("amount", "double")
    .add("gateway", "string")
    .add("issuedAt", "timestamp_ntz")
    .add("merchantReference", "string")
    .add("partner", "string")
    .add("paymentMode", "string")
    .add("points", "string")
    .add("products", "string")
    .add("terminalId", "string")
    .add("type", "string")
    .add("latitude", "double")
    .add("longitude", "double")
)

# Maps source header columns to their export column names.
HEADER_NAMES = {
    "card_no": "cardId",
    "total_txn_value": "amount",
    "transaction_date": "issuedAt",
    "merch_ref": "merchantReference",
    "form_of_pmt": "paymentMode",
    "terminal_id": "terminalId",
}

# Maps each JSON-encoded export column to its schema.
JSON_COLUMNS = {
    "user": "struct<id: string, type: string>",
    "gateway": "struct<id: int, transactionId: string>",
    "points": "struct<standard: double, bonus: double>",
    "products": """array<struct<
        amount: double, categoryCode: string, points: struct<standard: double, bonus: double>,
        productCode: bigint, quantity: double
    >>""",
}


def transaction_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    snapshot_day: date | None = None,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
) -> DataFrame:
    """Build one typed document per purchase for a day, with nested user, points and items."""
    warehouse = Warehouse(spark, data_dir)
    dimensions = Dimensions.read(
        warehouse, snapshot_day or run_day, hierarchy_day, excluded_terminals
    )
    documents = build_nested_documents(
        warehouse.loads(run_day, run_day), warehouse.read("txn_detail"), dimensions
    )
    return documents.select("transaction_id", *JSON_COLUMNS)


def transaction_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    snapshot_day: date | None = None,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    from_id: int | None = None,
    before_id: int | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export a day's point-issuing transactions in the 14-column export schema.

    `hierarchy_day` selects a separate snapshot of the merchant hierarchy. Purchases at
    `excluded_terminals` are exported with the default partner and coordinates.

    `from_id` and `before_id` select a half-open ID range, so a day can be split into disjoint
    ranges. A purchase with a malformed card number is exported without a card and reported under
    `rejects_dir`, or fails the job if `strict` is set.
    """
    warehouse = Warehouse(spark, data_dir)
    txn = filter_by_id_range(warehouse.loads(run_day, run_day), from_id, before_id)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    dimensions = Dimensions.read(
        warehouse, snapshot_day or run_day, hierarchy_day, excluded_terminals
    )
    return validate_and_render_export(warehouse, txn, dimensions, rejects).select(
        *EXPORT_SCHEMA.names
    )


def validate_and_render_export(
    warehouse: Warehouse, txn: DataFrame, dimensions: Dimensions, rejects: RejectsWriter
) -> DataFrame:
    """Report malformed card numbers and `render` the purchases in `txn` using `dimensions`."""

    def validate_cards() -> None:
        tables = {"txn": txn.where(is_purchase())}
        if dimensions.stored_contacts is not None:
            tables["contacts"] = dimensions.stored_contacts
        rejects.quarantine_malformed_cards(**tables)

    def build_records() -> DataFrame:
        return render(
            build_nested_documents(txn, warehouse.read("txn_detail"), dimensions)
        )

    _, records = run_concurrently(warehouse.spark, validate_cards, build_records)
    return records


def build_nested_documents(
    txn: DataFrame,
    txn_detail: DataFrame,
    dimensions: Dimensions,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Return the same rows as `build_purchase_headers`, with the four nested columns added.

    Each item is repeated once per duplicate header row and lookup match. A purchase with no line
    items gets a single default item. Items are sorted so that the output is deterministic.

    `by_day` also repartitions the documents for a write by load date, before broadcast joins, item
    repetition and JSON serialization widen the rows. It requires `txn` to be deduplicated.
    """
    passthrough_cols = ["partition_dt"] if by_day else []

    def get_lines_and_num_partitions() -> tuple[DataFrame, int]:
        num_partitions = estimate_num_partitions(txn)
        return (
            get_lines_for_headers(
                txn.where(is_purchase()), txn_detail, num_partitions, *passthrough_cols
            ),
            num_partitions,
        )

    (lines, num_partitions), _ = run_concurrently(
        txn.sparkSession, get_lines_and_num_partitions, dimensions.prepare
    )
    lines = lines.repartition(num_partitions, "transaction_id")
    baskets = aggregate_basket_items(lines, dimensions.by_group, *passthrough_cols)
    large_lookups = dimensions.header_lookups(small=False)
    if by_day:
        joined = _join_baskets_by_day(txn, baskets, large_lookups, num_partitions)
    else:
        joined = _deduplicate_and_enrich_headers(
            txn, large_lookups, num_partitions
        ).join(baskets, "transaction_id", "left")
    items = F.coalesce("items", F.array(build_item_struct(lambda _: F.lit(None))))
    repeat_count = (
        F.col("copies")
        * _match_count_or_one("contact_matches")
        * _match_count_or_one("outlet_matches")
    )
    repeated_items = F.flatten(
        F.transform(items, lambda item: F.array_repeat(item, repeat_count.cast("int")))
    )
    products = F.when(repeat_count == 1, items).otherwise(repeated_items)
    return (
        _join_lookups(joined, dimensions.header_lookups(small=True))
        .withColumns(build_header_structs() | {"products": products})
        .drop("items")
    )


def render(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one `EXPORT_SCHEMA` row per document and place, plus ID, load date and `passthrough_cols`."""
    derived_cols = {
        "merchantReference": strip("merchantReference"),
        "paymentMode": strip("paymentMode"),
        "partner": F.coalesce("place.participant_name", F.lit("")),
        "type": F.lit(FEED),
        "latitude": or_zero("place.latitude"),
        "longitude": or_zero("place.longitude"),
        **{name: escape_quotes(name) for name in ("user", "gateway")},
        **{
            name: escape_quotes(with_shortest_doubles(name))
            for name in ("points", "products")
        },
    }
    return (
        documents.withColumn("place", F.explode_outer("places"))
        .withColumnsRenamed(HEADER_NAMES)
        .withColumns({name: to_compact_json(name) for name in JSON_COLUMNS})
        .withColumns(derived_cols)
        .select(
            *EXPORT_SCHEMA.names, "transaction_id", "partition_dt", *passthrough_cols
        )
    )


def build_purchase_headers(txn: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per purchase, with its `copies` count and card and terminal lookup columns."""
    headers = _deduplicate_and_enrich_headers(
        txn, dimensions.header_lookups(small=False), estimate_num_partitions(txn)
    )
    return _join_lookups(headers, dimensions.header_lookups(small=True))


def _deduplicate_and_enrich_headers(
    txn: DataFrame, lookups: Iterable[Lookup], num_partitions: int
) -> DataFrame:
    """Deduplicate purchases, adding `copies` and `lookups`, partitioned by ID for the line item join."""
    headers = purchases(txn).drop("tx_type_code")
    enriched = _join_lookups(headers, lookups, num_partitions).repartition(
        num_partitions, "transaction_id"
    )
    # Duplicates are exact, so grouping by every column keeps this a hash aggregate.
    return enriched.groupBy(*enriched.columns).agg(F.count("*").alias("copies"))


def _join_baskets_by_day(
    txn: DataFrame, baskets: DataFrame, lookups: Iterable[Lookup], num_partitions: int
) -> DataFrame:
    """Join each purchase in the already deduplicated `txn` to its `lookups` and basket.

    Headers, lookup matches and items are unioned and merged in a single shuffle that also
    partitions by day, salting large days to limit skew. The lookup joins before that shuffle only
    transaction IDs and keys.
    """
    keys = ["partition_dt", "transaction_id"]
    purchase_rows = purchases(txn).drop("tx_type_code")
    combined = headers = purchase_rows.withColumn("copies", F.lit(1).cast("bigint"))
    for lookup in lookups:
        matches = lookup.attach(
            purchase_rows.select(*keys, *lookup.keys), "inner", num_partitions
        )
        combined = combined.unionByName(
            matches.drop(*lookup.keys), allowMissingColumns=True
        )
    combined = combined.unionByName(baskets, allowMissingColumns=True)
    num_salts = F.ceil(F.count("*") * TASK_PARTS / get_rows_per_task(txn)).alias(
        "shares"
    )
    purchase_window = Window.partitionBy(*keys, "share")
    added_cols = [name for name in combined.columns if name not in headers.columns]
    return (
        combined.join(
            F.broadcast(txn.groupBy("partition_dt").agg(num_salts)),
            "partition_dt",
            "left",
        )
        .withColumn("share", F.pmod(F.xxhash64("transaction_id"), "shares"))
        .repartition(TASK_PARTS * num_partitions, "partition_dt", "share")
        .withColumns(
            {
                name: F.first(name, ignorenulls=True).over(purchase_window)
                for name in added_cols
            }
        )
        .where(F.isnotnull("copies"))
        .drop("share", "shares")
    )


def _join_lookups(
    df: DataFrame, lookups: Iterable[Lookup], num_partitions: int | None = None
) -> DataFrame:
    for lookup in lookups:
        df = lookup.attach(df, tasks=num_partitions)
    return df


def build_header_structs() -> dict[str, Column]:
    """Build the header-level structs. Points come from the header and are never summed from lines."""
    default_user = F.struct(F.lit("").alias("id"), F.lit("").alias("type"))
    transaction_id = F.col("transaction_id").cast("string").alias("transactionId")
    return {
        "user": F.coalesce("user", default_user),
        "gateway": F.struct(F.lit(GATEWAY_ID).alias("id"), transaction_id),
        "points": _build_points_struct(
            F.col("std_points_value"), F.col("bonus_points_value")
        ),
    }


def get_lines_for_headers(
    headers: DataFrame,
    txn_detail: DataFrame,
    num_partitions: int | None = None,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the line items that match `headers`, with the headers' `passthrough_cols` added.

    Line items have no date, but IDs roughly increase over time, so filtering on a few ID ranges
    lets the scan skip most of the history. If there are too many IDs to broadcast, only lines in
    the dense ID block or passing a prefilter on late-arriving IDs are shuffled for the exact join.
    """
    join_key = F.col("transaction_id")
    ids = headers.select("transaction_id", *passthrough_cols)
    id_ranges = IdRanges.of(ids, "transaction_id")
    candidate_lines = txn_detail.where(id_ranges.cover("transaction_id"))
    partitioned_ids = (
        ids if num_partitions is None else ids.repartition(num_partitions, join_key)
    )
    id_lookup = Lookup.of_rows(
        partitioned_ids.distinct(), ["transaction_id"], id_ranges.count
    )
    if id_ranges.count and not id_lookup.is_small:
        # Map the whole dense block to a single null key so that it does not saturate the prefilter.
        candidate_lines = prefilter_by_keys(
            candidate_lines,
            F.when(~is_in_dense_block(ids, "transaction_id"), join_key),
            ids,
        )
    # Use an inner join: Spark would push a semi join below the repartition and shuffle twice.
    return id_lookup.attach(candidate_lines, "inner", num_partitions)


def aggregate_basket_items(
    txn_detail: DataFrame, group_lookup: Lookup, *passthrough_cols: str
) -> DataFrame:
    """Collect sorted `items` per transaction and `passthrough_cols`, keeping duplicate lines."""
    repeated_items = F.array_repeat(
        build_item_struct(), _match_count_or_one("group_matches").cast("int")
    )
    return (
        group_lookup.attach(txn_detail.withColumns(parse_line_columns()))
        .select(
            "transaction_id", *passthrough_cols, F.explode(repeated_items).alias("item")
        )
        .groupBy("transaction_id", *passthrough_cols)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


def build_item_struct(get_column: Callable[[str], Column] = F.col) -> Column:
    """Build an item struct from the typed line columns `get_column` returns, with defaults for nulls."""
    return F.struct(
        or_zero(get_column("value")).alias("amount"),
        format_code(get_column("group_code")).alias("categoryCode"),
        _build_points_struct(get_column("std_pts"), get_column("bonus_pts")).alias(
            "points"
        ),
        or_zero(get_column("product_code")).alias("productCode"),
        or_zero(get_column("qty")).alias("quantity"),
    )


def _build_points_struct(standard: Column, bonus: Column) -> Column:
    return F.struct(or_zero(standard).alias("standard"), or_zero(bonus).alias("bonus"))


def _match_count_or_one(count_col: str) -> Column:
    """Return the lookup match count, defaulting to 1 so that unmatched rows still count once."""
    return F.coalesce(count_col, F.lit(1))
