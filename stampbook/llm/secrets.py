"""Incremental secret scanning over content-addressed blobs, using built-in Spark functions.

A text is identified by its SHA-256, and a rule version by a hash of its definition. A ledger records
which rule versions have been run on which blobs and where they matched, but never the secrets
themselves. A scan processes only the (blob, rule version) pairs missing from the ledger, so a file
that appears under many paths and revisions is scanned once, and changing a rule reruns only it.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions import column_named
from stampbook.llm.corpus import let, empty_if_null
from stampbook.operators.joins import Lookup
from stampbook.storage import FileStore, materialize, new_scratch_path

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>,"
    " findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The `pattern` must never match the empty string. A match is discarded if its capture `group` is
    shorter than `min_length`. The literal `keyword` is a prefilter: texts that do not contain it
    are skipped without running the regex.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", keyword="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Well-known key and token formats, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]++-----)?",
        keyword="PRIVATE KEY-----",
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", keyword=".eyJ"
    ),
    SecretRule("bearer", r"(?<=Bearer )[A-Za-z0-9._~+/-]{20,}=*", keyword="Bearer "),
    SecretRule(
        "prefixed", r"(?<!\w)(?:gh[opsur]|npm|[rs]k_live)_[A-Za-z0-9]{24,}", keyword="_"
    ),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", keyword="://"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the secrets in each `text`, skipping scans already recorded in the ledger.

    `path_columns` identify a file version, for example by repository, path and revision. Returns
    them in the `path` struct, along with the `blob` hash and its `spans` of `kind`, `start` and
    `end`. Spans are end-exclusive code point offsets, sorted by start and then by order in `rules`.

    The ledger is append-only and each of its rows is self-contained, so a failed scan is safe to
    retry. If `ledger_dir` is omitted, a new ledger is created in scratch space.

    Each input row produces one output row, even with a null or duplicate path. A null text is
    treated as the empty blob, which has no spans. Other columns are ignored, and empty input
    produces empty output.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each only once")
    spark = file_versions.sparkSession
    ledger_dir = ledger_dir or new_scratch_path(spark, "ledger")
    hashed_files = file_versions.select(
        F.struct(*map(column_named, path_columns)).alias("path"),
        F.unhex(F.sha2(empty_if_null("text"), 256)).alias("blob"),
        empty_if_null("text").alias("text"),
    )
    paths = materialize(hashed_files.drop("text"))

    # Read each unscanned blob from a single path, so its copies are not shuffled into one task.
    unscanned = Lookup.store(
        _find_unscanned_blobs(paths, read_ledger(spark, ledger_dir), rules), ["place"]
    )
    if unscanned.size_bytes:
        texts = hashed_files.select(
            F.struct(_path_hash(), "blob").alias("place"), "text"
        )
        _scan(unscanned.attach(texts, "inner"), rules).write.mode("append").parquet(
            ledger_dir
        )

    findings = Lookup.store(
        _get_current_findings(read_ledger(spark, ledger_dir), rules), ["blob"]
    )
    return findings.attach(paths).select(
        "path",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger, one row per blob scan. Returns an empty DataFrame if it does not exist."""
    if FileStore(spark, ledger_dir).exists(ledger_dir):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return spark.createDataFrame([], LEDGER_SCHEMA).limit(0)


def _path_hash() -> Column:
    return F.xxhash64("path").alias("path_hash")


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one `place` join key and the pending `rule_versions` for each blob that needs a scan."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    current_versions = F.lit([rule.version for rule in rules])
    pending_versions = F.coalesce(
        F.array_except(current_versions, "seen"), current_versions
    )
    return (
        paths.groupBy("blob")
        .agg(F.min(_path_hash()).alias("path_hash"))
        .join(scanned, "blob", "left")
        .select(
            F.struct("path_hash", "blob").alias("place"),
            pending_versions.alias("rule_versions"),
        )
        .where(F.size("rule_versions") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan `blobs` and return new ledger rows. Match and gap lengths are shuffled, not the text."""
    matches = F.flatten(F.array_compact(F.array(*map(_match_rule, rules))))
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("index")
    start = F.col("end") - F.col("length")
    finding = F.struct("rule_version", start.alias("start"), "end")
    return (
        blobs.select("place.blob", "rule_versions", F.inline_outer(matches))
        .repartition("blob")
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("is_valid"), finding)).alias("findings"))
    )


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's `length` and preceding `gap`, or null if skipped or nothing matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def to_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("index"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["tested"]) >= rule.min_length).alias("is_valid"),
        )

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        captures = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        parts = F.arrays_zip(
            gaps.alias("gap"), matches.alias("whole"), captures.alias("tested")
        )
        return F.when(F.size(matches) > 0, F.transform(parts, to_match_struct))

    should_scan = F.array_contains("rule_versions", rule.version) & text.contains(
        rule.keyword
    )
    return F.when(
        should_scan, let(F.regexp_extract_all(text, pattern, 0), measure_matches)
    )


def _get_current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the `spans` of each blob that has findings under the current rule versions."""
    kinds = F.lit([rule.kind for rule in rules])
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )

    def label_span(span: Column) -> Column:
        kind = kinds[span["number"] - 1]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", rule_position.alias("number"), "end"))
    )
    return (
        ledger.select("blob", F.inline("findings"))
        .where(rule_position > 0)
        .groupBy("blob")
        .agg(F.transform(sorted_spans, label_span).alias("spans"))
    )
