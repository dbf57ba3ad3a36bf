"""Find pages with similar audiences using MinHash LSH, avoiding an all-pairs comparison."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewtide.operators.lookup import lookup, salted_lookup
from viewtide.operators.ranking import with_rank
from viewtide.operators.visits import identified
from viewtide.sources.workspace import materialize

# Buckets with more pages than this are split; any that remain oversized are compared in blocks of this size.
MAX_PAGES_PER_BUCKET = 64
# Each audience is salted into slices of about this many users, and each slice is hashed by one task.
USERS_PER_SLICE = 10_000


def find_similar_pages(
    views: DataFrame,
    min_users: int = 20,
    min_similarity: float = 0.25,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find pairs of pages whose audiences meet the minimum size and Jaccard similarity.

    MinHash generates candidate pairs, which are then verified exactly, so the only possible errors
    are false negatives. A pair right at the thresholds is missed with probability ``miss_rate``,
    and a more similar pair far less often.
    """
    visits = identified(views).select("pageid", "userid").distinct()
    sizes = (
        visits.groupBy("pageid")
        .agg(count("*").alias("users"))
        .filter(col("users") >= min_users)
    )
    audiences = materialize(
        salted_lookup(visits, sizes, "pageid", "userid", source=views, how="inner")
    )
    candidates = find_candidate_pairs(audiences, min_users, min_similarity, miss_rate)

    small_audiences = audiences.select(col("pageid").alias("small"), "userid")
    small_audiences = salted_lookup(
        small_audiences, candidates, "small", "userid", how="inner"
    )
    large_audiences = audiences.select(col("pageid").alias("large"), "userid")
    shared_users = col("shared_users")
    return (
        lookup(small_audiences, large_audiences, ["large", "userid"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_users"))
        .select(
            least("small", "large").alias("page_a"),
            greatest("small", "large").alias("page_b"),
            shared_users,
            (
                shared_users / (col("small_users") + col("large_users") - shared_users)
            ).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def find_candidate_pairs(
    audiences: DataFrame, min_users: int, min_similarity: float, miss_rate: float
) -> DataFrame:
    """Return the page pairs that share an LSH bucket in at least two bands, smaller audience first."""
    buckets = materialize(
        _filter_multi_page_buckets(
            _assign_lsh_buckets(
                audiences, compute_num_bands(min_users, min_similarity, miss_rate)
            )
        )
    )
    is_oversized = col("pages") > MAX_PAGES_PER_BUCKET
    if not buckets.filter(is_oversized).isEmpty():
        sub_buckets = _split_oversized_buckets(
            buckets.filter(is_oversized), audiences, min_users, min_similarity
        )
        buckets = buckets.filter(~is_oversized).unionByName(
            materialize(_filter_multi_page_buckets(sub_buckets))
        )

    num_blocks = ceil(col("pages") / MAX_PAGES_PER_BUCKET)
    page_block = pmod(xxhash64("pageid"), num_blocks)
    paired_block = explode(sequence(lit(0), num_blocks - 1))
    blocked = buckets.select(
        "band", "bucket", page_block, paired_block, "pageid", "users"
    )
    small = blocked.toDF(
        "band", "bucket", "small_block", "large_block", "small", "small_users"
    )
    large = blocked.toDF(
        "band", "bucket", "large_block", "small_block", "large", "large_users"
    )
    return (
        small.join(large, ["band", "bucket", "small_block", "large_block"])
        .filter("(small_users, small) < (large_users, large)")
        .filter(col("small_users") >= min_similarity * col("large_users"))
        .groupBy("small", "small_users", "large", "large_users")
        .agg((F.min("band") < F.max("band")).alias("met_twice"))
        .filter("met_twice")
        .drop("met_twice")
    )


def compute_num_bands(min_users: int, min_similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_rate`` at the minimum audience size and similarity."""
    min_overlap = 2 * min_users * min_similarity / (1 + min_similarity)
    if min_overlap < 2 or miss_rate <= 0:
        raise ValueError(
            "the thresholds must imply at least two shared users, and the miss rate must be positive"
        )
    p_match = min_similarity * (min_overlap - 1) / (min_overlap / min_similarity - 1)
    return next(
        n
        for n in itertools.count(2)
        if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1) <= miss_rate
    )


def _assign_lsh_buckets(audiences: DataFrame, num_bands: int) -> DataFrame:
    """Assign each page to one LSH bucket per band.

    Each band hashes users into two disjoint bins and takes the page's minimum hash in each. Pages in
    the same bucket therefore share two distinct users, so one very active user can't fill a bucket.
    """
    salt = pmod(xxhash64("userid"), ceil(col("users") / USERS_PER_SLICE))
    min_hashes = [
        F.min(when(pmod("hash", lit(2)) == parity, col("hash"))) for parity in (0, 1)
    ]
    return (
        audiences.repartition("pageid", salt)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("hash", xxhash64("band", "userid"))
        .groupBy("pageid", "users", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
    )


def _filter_multi_page_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the buckets with more than one page, adding the page count as ``pages``."""
    sizes = (
        buckets.groupBy("bucket")
        .agg(count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    return lookup(buckets, sizes, ["bucket"], "inner")


def _split_oversized_buckets(
    oversized: DataFrame, audiences: DataFrame, min_users: int, min_similarity: float
) -> DataFrame:
    """Split buckets by one more shared user, using prefix filtering so that no similar pair is lost.

    A similar pair shares at least n users, so it still shares one after each page drops its n - 1
    most active users. Those users are the crawlers that fill a bucket with unrelated pages.
    """
    activity = audiences.groupBy("userid").agg(count("*").alias("activity"))
    page_users = lookup(
        audiences, oversized.select("pageid").distinct(), ["pageid"], "left_semi"
    )
    page_users = with_rank(
        materialize(lookup(page_users, activity, ["userid"])),
        ["pageid"],
        ["activity", "userid"],
    )
    min_overlap = floor(
        (col("users") + min_users) * min_similarity / (1 + min_similarity)
    )
    prefix_users = page_users.filter(
        col("rank") <= col("users") - min_overlap + 1
    ).select("pageid", "userid")
    return lookup(prefix_users, oversized, ["pageid"], "inner").select(
        "pageid", "users", "band", xxhash64("bucket", "userid").alias("bucket")
    )
