"""Member segmentation by purchase behaviour."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.operators.clustering import with_segments
from stampbook.plans.transactions import get_card_spending
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize


def member_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    segments: int = 5
) -> DataFrame:
    """Segment members by purchase frequency, average spend, channel and recency.

    The four features are standardised to give them equal weight, then clustered with k-means.
    """
    cards_df = materialize(
        get_card_spending(Warehouse(spark, data_dir).loads(last_day=run_day))
        .groupBy("card_no")
        .agg(
            F.count("*").alias("purchases"),
            F.avg("spend").alias("mean_amount"),
            F.avg("online").alias("online_share"),
            F.datediff(F.lit(run_day), F.max("partition_dt")).alias("recency_days"),
        )
    )
    features = {
        "frequency": F.log1p("purchases"),
        "size": F.log1p("mean_amount"),
        "channel": F.col("online_share"),
        "recency": F.col("recency_days"),
    }
    stats_df = cards_df.agg(
        *[
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        ]
    )
    scaled_features = {
        name: (feature - (mean or 0.0)) / (stddev or 1.0)
        for (name, feature), (mean, stddev) in zip(features.items(), stats_df.first())
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = assembler.transform(cards_df.withColumns(scaled_features))
    return with_segments(features_df, segments).select(*cards_df.columns, "segment")
