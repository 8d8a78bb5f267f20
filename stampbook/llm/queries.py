"""Queries that run each operator on the corpus tables in a directory and digest the results.

The digests make it easy to compare two runs without storing their texts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from stampbook.llm.context_mixing import train_context_mixer
from stampbook.llm.corpus import empty_if_null, read_table
from stampbook.llm.decontamination import find_contamination
from stampbook.llm.mixing import plan_mix
from stampbook.llm.near_duplicates import find_near_duplicates
from stampbook.llm.pii import train_pii_model
from stampbook.llm.pii_candidates import BASE_KINDS
from stampbook.llm.pii_examples import generate_synthetic_examples
from stampbook.llm.repeats import remove_repeats
from stampbook.llm.search import quantize, top_k
from stampbook.llm.secrets import BASE_RULES, scan_secrets
from stampbook.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from stampbook.llm.unigrams import with_unigram_scores

QUERY_ID_STEP = 100


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the output.

    SHA-256 digests of parts cannot be combined, so each conversation is a single record here.
    """
    formatted = F.col("formatted")
    parsed = format_conversations(turns, template, turns_per_part=None).withColumns(
        {
            "turns": template.parse(formatted),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        "escape_level",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and hash each document's remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the context mixer and a unigram model.

    Both models are trained on six sevenths of the documents.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    train_docs = docs.where(~held_out)
    scored = with_unigram_scores(
        train_context_mixer(train_docs).with_bits(docs),
        train_docs,
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("bits"),
        (F.octet_length(empty_if_null("text")) + 1).alias("bytes"),
    )
    bits = F.col("bits")
    derived_columns = {
        "score": -bits * math.log10(2),
        "bits_per_byte": bits / F.col("bytes"),
    }
    return scored.withColumns(derived_columns).drop("bits", "bytes")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, using both the strict formats and the classifier."""
    docs = read_table(spark, data_dir, "documents")
    spans = train_pii_model(generate_synthetic_examples(docs)).spans(F.col("text"))
    base_spans = F.filter("spans", lambda span: span["is_base"])
    detections = docs.select("doc_id", spans.alias("spans"))
    return detections.select("doc_id", *_build_span_digests(base_spans, BASE_KINDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, including repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = F.col("copies") * F.col("size")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def secret_scan(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Later runs with the same `ledger_dir` scan only new texts."""
    detections = scan_secrets(read_table(spark, data_dir, "documents"), ledger_dir)
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return detections.select("path.doc_id", *_build_span_digests(base_spans, kinds))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for embeddings whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    score = model.score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, so other tools can reproduce the split.

    A null id is in no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _build_span_digests(base_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of `base_spans`, followed by all `spans` as a string."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    ]
