"""Approximate Jaccard similarity self-join of large sets, using fixed-size sketches.

Candidates come from one-permutation MinHash (Li, Owen and Zhang, NIPS 2012): members are hashed
into bins, and two sets share a bin's minimum hash with probability equal to their similarity. Only
candidates are then scored, using theta sketches, which are exact up to their nominal size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BINS = 256
SKETCH_LOG_SIZE = 13

# Both are fractions of the similarity threshold. The first sets the share of bins a candidate must
# match. The second sets the share that is assumed to match without being compared.
REQUIRED_AGREEMENT = 2 / 3
ASSUMED_AGREEMENT = 1 / 3


def find_similar_sets(memberships: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs `owner_a < owner_b` with an estimated `similarity` >= `min_similarity`.

    `memberships` has the columns `owner` and `member`, and may contain duplicates. `size_a` and
    `size_b` are exact. The estimate has a standard error below 0.01.
    """
    memberships = (
        memberships.where(F.isnotnull("owner")).select("owner", "member").distinct()
    )
    sketches = memberships.groupBy("owner").agg(
        F.theta_sketch_agg("member", SKETCH_LOG_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_LOG_SIZE)
    )
    similarity = F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity")
    return (
        _find_candidate_pairs(memberships, min_similarity)
        .join(sketches.toDF("owner_a", "sketch_a"), "owner_a")
        .join(sketches.toDF("owner_b", "sketch_b"), "owner_b")
        .select("owner_a", "owner_b", "size_a", "size_b", similarity)
        .where(F.col("similarity") >= min_similarity)
    )


def _find_candidate_pairs(memberships: DataFrame, min_similarity: float) -> DataFrame:
    """Return the owner pairs whose MinHash signatures match in enough bins.

    Each owner's most frequent hashes are excluded from the self-join and assumed to match. This
    stops a member of nearly every set from generating pairs, without losing any candidates.
    """
    owner_window = Window.partitionBy("owner")
    hashed = memberships.withColumn("hash", F.xxhash64("member"))
    signatures = (
        hashed.groupBy("owner", F.pmod("hash", SKETCH_BINS))
        .agg(F.min("hash").alias("hash"), F.count("*").alias("size"))
        .withColumn("sharers", F.count("*").over(Window.partitionBy("hash")))
        .select(
            "hash",
            "owner",
            F.sum("size").over(owner_window).alias("size"),
            (F.count("*").over(owner_window) * min_similarity).alias("expected"),
            F.row_number()
            .over(owner_window.orderBy(F.desc("sharers"), "hash"))
            .alias("crowding"),
        )
        .where(F.col("crowding") > F.col("expected") * ASSUMED_AGREEMENT)
        .drop("crowding")
    )
    min_matches = F.greatest("expected_a", "expected_b") * (
        REQUIRED_AGREEMENT - ASSUMED_AGREEMENT
    )
    return (
        signatures.toDF("hash", "owner_a", "size_a", "expected_a")
        .join(signatures.toDF("hash", "owner_b", "size_b", "expected_b"), "hash")
        .where(F.col("owner_a") < F.col("owner_b"))
        .groupBy("owner_a", "owner_b", "size_a", "size_b", min_matches.alias("needed"))
        .count()
        .where(F.col("count") >= F.col("needed"))
    )
