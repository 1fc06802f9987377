"""Listing recommendations based on community detection in the bipartite guest-listing graph.

Label propagation alternates over all edges: each guest takes the most common label among their listings, and each
listing the most common label among its guests. Cost is therefore linear in the number of stays, even if one guest
accounts for a third of them. Each community ranks the listings its guests stayed at, and every guest also gets a global
popularity list. A candidate's score is its maximum across the guest's lists. For a guest who has visited m listings,
the top k unseen listings thus lie within the first k + m entries of each list, so pruning the rest is lossless.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_lookup, materialize_lookup, union_all
from lodgewatch.operators.ranking import top_per_group
from lodgewatch.operators.running import running_sum, with_running_aggregates
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

HOLDOUT_START_DATE = date(2024, 1, 1)
NUM_RECOMMENDATIONS = 10

# Number of listing-to-guest-to-listing label propagation rounds, which bounds how far a community can spread.
PROPAGATION_ROUNDS = 3
# Pseudo-count added to a community's size to smooth its visit rates.
PRIOR_GUESTS = 5

# Target number of candidate rows per task.
OFFERS_PER_TASK = 500_000
# A guest's candidates are salted into one additional bucket per this many stays.
STAYS_PER_SHARE = 100

# Key of the global popularity list. Every other list is keyed by its community's seed listing ID.
_GLOBAL_LIST = "everyone"


def recommend_listings(
    comments: DataFrame,
    cutoff_date: date,
    k: int = NUM_RECOMMENDATIONS,
    exchanges: int = PROPAGATION_ROUNDS,
) -> DataFrame:
    """Rank the top `k` unseen listings per guest with typed comments on two or more listings before `cutoff_date`."""
    reviews = comments.filter(
        f"reviewer_id IS NOT NULL AND review_date < date'{cutoff_date}'"
    )
    all_stays = materialize(
        reviews.select("reviewer_id", "listing_id").distinct(), "stays"
    )
    popularity = materialize(
        all_stays.groupBy("listing_id").agg(F.count("*").alias("guests")), "popularity"
    )
    returning_guests = (
        all_stays.groupBy("reviewer_id")
        .agg(F.count("*").alias("known"))
        .filter("known >= 2")
    )
    stays = materialize(
        join_lookup(all_stays, returning_guests, ["reviewer_id"]), "return-stays"
    )

    listing_communities = popularity.selectExpr(
        "listing_id", "guests AS origin_guests", "listing_id AS origin"
    )
    for _ in range(exchanges):
        guest_communities = _assign_community_by_vote(
            stays.join(listing_communities, "listing_id"), "reviewer_id"
        )
        listing_communities = _assign_community_by_vote(
            stays.join(guest_communities, "reviewer_id"), "listing_id"
        )

    guest_sections = (
        stays.join(listing_communities, "listing_id")
        .selectExpr(
            "reviewer_id",
            "known",
            f"explode(array(string(origin), '{_GLOBAL_LIST}')) AS list",
        )
        .distinct()
        .selectExpr(
            "reviewer_id",
            "known",
            "list",
            f"explode(sequence(0, {_section_sql(f'known + {k - 1}')})) AS section",
        )
    )
    entries = _build_candidate_lists(stays, guest_communities, popularity).withColumn(
        "section", F.expr(_section_sql("position"))
    )
    candidates = join_lookup(
        materialize_lookup(guest_sections), entries, ["list", "section"]
    )
    return _select_top_unseen(
        candidates.select("reviewer_id", "known", "listing_id", "strength", "guests"),
        stays,
        k,
    )


def _select_top_unseen(candidates: DataFrame, stays: DataFrame, k: int) -> DataFrame:
    """Return each guest's top `k` candidates, excluding listings they have already stayed at.

    The candidate join has a high fan-out, but Spark would size tasks by its input. Candidates are therefore counted
    and repartitioned to match their actual volume before anything is buffered in memory.
    """
    num_partitions = max(
        candidates.sparkSession.sparkContext.defaultParallelism,
        -(-candidates.count() // OFFERS_PER_TASK),
    )
    unseen = (
        union_all([candidates, stays.withColumn("visited", F.lit(True))])
        .withColumn(
            "share",
            F.expr(f"pmod(xxhash64(listing_id), known div {STAYS_PER_SHARE} + 1)"),
        )
        .repartition(num_partitions, "reviewer_id", "share")
        .groupBy("reviewer_id", "share", "listing_id")
        .agg(*(F.max(name).alias(name) for name in ("strength", "guests", "visited")))
        .filter("visited IS NULL")
    )
    top_per_bucket = top_per_group(
        unseen, ["reviewer_id", "share"], _ranking_order(), k
    ).repartition(num_partitions, "reviewer_id")
    return top_per_group(top_per_bucket, ["reviewer_id"], _ranking_order(), k).select(
        "reviewer_id", "rank", "listing_id"
    )


def _ranking_order() -> list[Column | str]:
    return [F.desc("strength"), F.desc("guests"), "listing_id"]


def _section_sql(position: str) -> str:
    """Return SQL mapping a list position to its section index. Section boundaries start at 16 and double each time."""
    return f"length(bin(greatest({position}, 8))) - 4"


def _assign_community_by_vote(votes: DataFrame, member_col: str) -> DataFrame:
    """Assign each member to the community with the most votes, breaking ties by seed listing popularity."""
    vote_counts = votes.groupBy(member_col, "origin_guests", "origin").count()
    winners = vote_counts.groupBy(member_col).agg(
        F.max(F.struct("count", "origin_guests", "origin")).alias("winner")
    )
    return materialize(
        winners.select(member_col, "winner.origin_guests", "winner.origin"), "circles"
    )


def _build_candidate_lists(
    stays: DataFrame, guest_communities: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Build each ranked `list` with a zero-based `position`. `strength` is the community's smoothed visit rate."""
    community_sizes = guest_communities.groupBy("origin").agg(
        F.count("*").alias("members")
    )
    visits = materialize(
        stays.join(guest_communities, "reviewer_id")
        .groupBy("origin", "listing_id")
        .count(),
        "visits",
    )
    strength_sql = f"count / (members + {PRIOR_GUESTS}) AS strength"
    entries = (
        join_lookup(visits, community_sizes, ["origin"])
        .join(popularity, "listing_id")
        .selectExpr("string(origin) AS list", "listing_id", strength_sql, "guests")
        .union(popularity.selectExpr(f"'{_GLOBAL_LIST}'", "listing_id", "0D", "guests"))
    )
    return with_running_aggregates(
        entries, ["list"], _ranking_order(), {"position": running_sum(F.lit(1))}
    )


def guest_listing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen listings to each returning guest, based on review history before 2024."""
    return recommend_listings(
        JobInputs(spark, data_dir).typed_comments, HOLDOUT_START_DATE
    )
