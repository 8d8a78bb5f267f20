"""Mix sources to target weights with Pareto order sampling, using only built-in Spark functions.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document. The
remaining 0.4 is a sample with a fixed size in words. Each document gets an inclusion probability
`p` and a uniform draw `u`, and is ranked by `(u / (1 - u)) / (p / (1 - p))`. The sample is a
prefix of that ranking. See Rosén, "On sampling with probability proportional to size", 1997.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.llm.corpus import (
    WORD_PATTERN,
    document_key,
    empty_if_null,
    hash_bucket,
    join_findings,
)
from stampbook.operators.joins import Lookup
from stampbook.operators.numbering import with_row_number
from stampbook.storage import materialize

_RANDOM_DRAW_RANGE = 1 << 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the size and composition of a data mix.

    `weights` maps sources to weights, and omitted sources get 0. If it is a sequence, the weights
    are assigned round-robin to the sources in code-point order, with null last. The total word
    budget is `volume` times the corpus size, and each source is capped at `max_copies` times its
    own size. Within a source, inclusion probabilities are proportional to `preference`, a positive
    function of document size. The default slightly down-weights very short documents.
    """

    weights: dict[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_copies: int = 2
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_copies) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many `copies` of each row of `doc_id`, `source` and `text` go into the mix.

    Also returns the row's `key`, `doc_id`, `source`, its `size` in words, and its source's
    `source_size` and `target`. Each source ends up within half a document of its target.

    Null is a valid source. A null or empty text has size 0 and gets only the guaranteed copies.
    There is one output row per input row, so empty input produces empty output. Random draws are
    derived from a hash of the row, so results are deterministic regardless of partitioning, and
    duplicate rows are sampled together as if they were one larger document.
    """
    word_count = F.regexp_count(empty_if_null("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    sizes_df = materialize(
        docs_df.select(_source_document_key().alias("key"), word_count.alias("size"))
    ).select(
        "*",
        # Wrap the source in a struct for a null-safe join key; bare nulls never match.
        F.struct("key.source").alias("stratum"),
        F.when(F.col("size") > 0, config.preference(F.col("size"))).alias("preference"),
    )
    sources_df = sizes_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference").cast("decimal(24, 6)")).alias("mass"),
        F.ceil(F.sqrt(F.count("*"))).alias("band_count"),
    )
    quota_lookup = Lookup.store(
        _compute_quotas(_with_source_weights(sources_df, config), config), ["stratum"]
    )
    ranked_df = _with_cumulative_words(
        _with_pareto_rank(quota_lookup.attach(sizes_df, "inner"), config.seed)
    )
    midpoint = (F.col("words_before") + F.col("words_through")) / 2
    is_sampled = (F.col("size") > 0) & (midpoint < F.col("sample_size"))
    return ranked_df.select(
        "key",
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        (F.col("certain") + is_sampled.cast("bigint")).alias("copies"),
    )


def mix_sources(docs_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix by repeating each row of `docs_df` as many times as `plan_mix` specifies.

    Copies are numbered from 1 in `copy`, which replaces any existing column of that name.
    """
    copies_df = (
        plan_mix(docs_df, config)
        .where(F.col("copies") > 0)
        .select("key", "copies")
        .distinct()
    )
    selected_df = join_findings(
        docs_df.drop("copy"), _source_document_key(), copies_df, "inner"
    )
    return selected_df.select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def _source_document_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _with_source_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    source = F.col("stratum.source")
    if isinstance(config.weights, dict):
        weight_cases = [
            F.when(source.eqNullSafe(name), value)
            for name, value in config.weights.items()
        ]
        return materialize(
            sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    weight_array = F.array(*[F.lit(float(weight)) for weight in config.weights])
    numbered_df = with_row_number(sources_df.orderBy(source.asc_nulls_last()), "place")
    return numbered_df.withColumn(
        "weight", weight_array[(F.col("place") - 1) % len(config.weights)]
    )


def _compute_quotas(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, split into `certain` copies and a `sample_size` in words.

    Uses water-filling: the excess from capped sources is redistributed, raising the words per unit
    of weight, until no further source reaches its cap.
    """
    weight = F.col("weight")
    source_size = F.col("source_size")
    max_words = source_size * config.max_copies
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= max_words
        capped_count, total_words, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(source_size),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(28, 15)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        new_words_per_weight = (config.volume * total_words - capped_words) / float(
            uncapped_weight
        )
        words_per_weight = max(words_per_weight, new_words_per_weight)
        prev_capped_count = capped_count
    target = F.least(weight * words_per_weight, max_words.cast("double"))
    full_copies = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    return sources_df.withColumns(
        {
            "target": target,
            "certain": full_copies,
            "sample_size": target - full_copies * source_size,
        }
    )


def _with_pareto_rank(docs_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's Pareto `rank` and its `band`, a range bucket of similar ranks.

    Documents with an inclusion probability of at least 1 rank first, ordered by their draws.
    """
    draw = (
        hash_bucket(_RANDOM_DRAW_RANGE, F.lit(seed), "key") + 0.5
    ) / _RANDOM_DRAW_RANGE
    inclusion_prob = F.try_divide(
        F.col("sample_size") * F.col("preference"), F.col("mass")
    )
    is_probabilistic = (inclusion_prob > 0) & (inclusion_prob < 1)
    ranked_df = docs_df.withColumn(
        "rank",
        F.when(is_probabilistic, _odds(draw) / _odds(inclusion_prob)).otherwise(
            draw - 1
        ),
    )
    # Bucket by the rank's expected quantile within its source to get bands of roughly equal size.
    sample_rate = F.try_divide("sample_size", "source_size")
    rank = F.col("rank")
    quantile = F.when(
        rank > 0, 1 - (1 - sample_rate) / (1 - sample_rate + sample_rate * rank)
    ).otherwise(rank)
    return ranked_df.withColumn("band", F.floor(quantile * F.col("band_count")))


def _with_cumulative_words(ranked_df: DataFrame) -> DataFrame:
    """Add exclusive and inclusive running word counts per source, in rank order.

    No single task sorts a whole source: a source of `n` documents is split into about `sqrt(n)`
    bands of `sqrt(n)` documents each.
    """
    band_totals_df = ranked_df.groupBy("stratum", "band").agg(
        F.sum("size").alias("words")
    )
    band_offset = F.sum("words").over(
        Window.partitionBy("stratum").orderBy("band")
    ) - F.col("words")
    offsets_df = band_totals_df.select("stratum", "band", band_offset.alias("earlier"))
    band_window = Window.partitionBy("stratum", "band").orderBy("rank", "key")
    cumulative_words = F.col("earlier") + F.sum("size").over(band_window)
    tied_words = F.sum("size").over(
        band_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return ranked_df.join(offsets_df.hint("merge"), ["stratum", "band"]).withColumns(
        {
            "words_before": cumulative_words - tied_words,
            "words_through": cumulative_words,
        }
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
