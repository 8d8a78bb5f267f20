"""Recommendations of products that a member is likely to buy for the first time.

Cards are clustered by the product groups they buy from, with IDF weighting to favour rare groups.
A product's score is its share of buyers in the card's cluster, smoothed towards its overall share.
There are no pairwise card or product comparisons, so the cost is linear in the number of line items.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.clustering import with_segments
from stampbook.operators.joins import Lookup
from stampbook.operators.numbering import with_row_number
from stampbook.operators.ranking import top_n_per_key
from stampbook.plans.sales.products import parse_sales_lines
from stampbook.plans.transactions import filter_card_purchases, join_lines_to_headers
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize_with_count

NUM_PREFERENCE_SEGMENTS = 24

# Smoothing prior: the overall share is weighted by the segment's card count plus this constant.
PRIOR_CARDS = 100


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 9, 21),
    top: int = 5
) -> DataFrame:
    """Recommend the top-scoring products that each member has not bought, for personalised offers.

    Only transactions loaded on or before the cutoff are used.
    """
    warehouse = Warehouse(spark, data_dir)
    headers_df = filter_card_purchases(warehouse.loads(last_day=cutoff)).select(
        "transaction_id", "card_no"
    )
    cards_df, card_count = materialize_with_count(
        join_lines_to_headers(
            parse_sales_lines(warehouse.read("txn_detail")), headers_df
        )
        .where(F.isnotnull("product_code"))
        .groupBy("card_no")
        .agg(
            F.collect_set("product_code").alias("bought"),
            F.collect_set(F.col("group_code").cast("string")).alias("groups"),
        )
    )
    cards_df = _with_preference_vectors(cards_df)
    return _select_top_unpurchased(
        cards_df, _rank_products_by_segment(cards_df, card_count), top
    )


def _with_preference_vectors(cards_df: DataFrame) -> DataFrame:
    """Assign each card a `segment` by clustering its IDF-weighted product group vector.

    The feature vectors, and therefore the k-means centroids, have one dimension per product group.
    """
    vocabulary = sorted(
        code for (code,) in cards_df.select(F.explode("groups")).distinct().collect()
    )
    if not vocabulary:
        return cards_df.withColumn("segment", F.lit(0))
    feature_pipeline = Pipeline(
        stages=[
            CountVectorizerModel.from_vocabulary(
                vocabulary, inputCol="groups", outputCol="flags"
            ),
            IDF(inputCol="flags", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    features_df = feature_pipeline.fit(cards_df).transform(cards_df)
    return with_segments(features_df, NUM_PREFERENCE_SEGMENTS, starts=1)


def _rank_products_by_segment(cards_df: DataFrame, card_count: int) -> Lookup:
    """Build a lookup of every product's `score` and `rank` in every segment.

    The length of each segment's ranking is bounded by the size of the product catalogue.
    """
    segment_sizes = dict(cards_df.groupBy("segment").count().collect())
    segment_size = F.get(
        F.lit(
            [
                segment_sizes.get(segment, 0)
                for segment in range(NUM_PREFERENCE_SEGMENTS)
            ]
        ),
        "segment",
    )
    buyer_counts = [
        F.count_if(F.col("segment") == segment)
        for segment in range(NUM_PREFERENCE_SEGMENTS)
    ]
    prior_weight = segment_size + PRIOR_CARDS
    score = (F.col("buyers") + prior_weight * F.col("overall_share")) / (
        segment_size + prior_weight
    )
    scores_df, score_count = materialize_with_count(
        cards_df.select("segment", F.explode("bought").alias("product_code"))
        .groupBy("product_code")
        .agg(
            (F.count("*") / card_count).alias("overall_share"),
            F.array(*buyer_counts).alias("counts"),
        )
        .select("*", F.posexplode("counts").alias("segment", "buyers"))
        .select("segment", "product_code", score.alias("score"))
    )
    # Every segment ranks the same products, so all ranks can be derived from one global sort.
    numbered_df = with_row_number(
        scores_df.orderBy("segment", F.desc("score"), "product_code"), "place"
    )
    rank = F.col("place") - F.col("segment").cast("bigint") * (
        score_count // NUM_PREFERENCE_SEGMENTS
    )
    ranked_df = numbered_df.select(*scores_df.columns, rank.cast("int").alias("rank"))
    return Lookup.of_rows(ranked_df, ["segment", "rank"], score_count)


def _select_top_unpurchased(
    cards_df: DataFrame, ranking_lookup: Lookup, top_n: int
) -> DataFrame:
    """Return the `top_n` highest-ranked products that each card has not bought.

    A card that bought k products only needs its segment's first k + `top_n` ranks as candidates.
    """
    ranks = F.sequence(F.lit(1), F.size("bought") + top_n)
    candidates_df = cards_df.select(
        "card_no", "segment", F.explode(ranks).alias("rank")
    )
    purchased_df = cards_df.select("card_no", F.explode("bought").alias("product_code"))
    unpurchased_df = ranking_lookup.attach(candidates_df, "inner").join(
        purchased_df, purchased_df.columns, "left_anti"
    )
    recommendations_df = top_n_per_key(unpurchased_df, ["card_no"], ["rank"], top_n)
    return recommendations_df.select("card_no", "position", "product_code", "score")
