"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

    spark-submit --py-files stampbook.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains the tables `documents`, `labels` and `benchmark`. Every stage preserves its
input columns, regardless of their names, and returns an empty result for empty input. Null and
empty texts pass all filters.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.corpus import read_table
from stampbook.llm.decontamination import drop_contaminated, find_contamination
from stampbook.llm.mixing import mix_sources
from stampbook.llm.near_duplicates import drop_near_duplicates
from stampbook.llm.pii import train_pii_model
from stampbook.llm.pii_examples import generate_synthetic_examples
from stampbook.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from stampbook.session import build_session
from stampbook.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Nothing is dropped if there are no labels. Duplicate rows are kept or dropped together.
    """
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    text = F.col("text")
    return docs.where(
        text.isNull() | (text == "") | (model.score(text) < TOXICITY_THRESHOLD)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the lowest id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Each row is evaluated on its own text, even if ids are duplicated or null.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for changed texts. Keeps all rows."""
    model = train_pii_model(generate_synthetic_examples(docs))
    redacted = model.redacted(F.col("text"))
    length = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": length})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, numbering repeats in `copy`.

    Null is treated as a separate source, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with the corpus tables")
    parser.add_argument("output_dir", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
