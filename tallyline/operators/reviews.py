"""Reviews: ratings, helpfulness, moderation status and vote tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json import parse_payload, payload_id
from tallyline.operators.relations import review_votes, within_bounds


def product_average_rating(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating of APPROVED reviews per product (as stored); NULL with none."""
    approved = (reviews.filter((F.col("status") == "APPROVED") & F.col("product_id").isNotNull())
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("approved_reviews"),
                                           F.avg("rating").alias("average_rating")))
    return (products.select(F.col("id").alias("product_id")).join(approved, "product_id", "left")
            .select("product_id",
                    F.coalesce("approved_reviews", F.lit(0)).cast("bigint").alias("approved_reviews"),
                    "average_rating"))


def review_helpfulness(reviews: DataFrame) -> DataFrame:
    """Helpful votes as a percentage of all votes; 0 with no votes."""
    h = F.col("helpful_votes").cast("double")
    n = F.col("not_helpful_votes").cast("double")
    return reviews.select(F.col("id").alias("review_id"),
                          F.coalesce(F.try_divide(h * 100.0, h + n), F.lit(0.0)).alias("helpfulness"))


def apply_review_status(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """The latest moderation change by ``(event_time, event_id)`` wins and stamps
    ``updated_time``; changes for unknown reviews are ignored."""
    p = parse_payload("event_metadata")
    changes = (events.filter(F.col("event_type") == "REVIEW_STATUS_CHANGED")
               .select("event_id", "event_time", payload_id(p, "review_id").alias("review_id"),
                       p.getItem("status").alias("new_status"))
               .filter(F.col("review_id").isNotNull()))
    latest = changes.groupBy("review_id").agg(
        F.max(F.struct("event_time", "event_id", "new_status")).alias("_m"))
    j = reviews.join(latest, reviews["id"] == latest["review_id"], "left")
    return j.select(reviews["id"].alias("review_id"),
                    F.coalesce(F.col("_m.new_status"), F.col("status")).alias("status"),
                    F.coalesce(F.col("_m.event_time"), F.col("updated_time")).alias("updated_time"))


def review_vote_tally(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Add new votes ``(review_id, is_helpful)`` to each review's counters; repeat votes
    all count. Reviews without new votes keep their counters."""
    tally = votes.groupBy("review_id").agg(
        F.count_if(F.col("is_helpful")).alias("_h"), F.count_if(~F.col("is_helpful")).alias("_n"))
    j = reviews.join(tally, reviews["id"] == tally["review_id"], "left")
    return j.select(reviews["id"].alias("review_id"),
                    (F.col("helpful_votes") + F.coalesce("_h", F.lit(0))).cast("int").alias("helpful_votes"),
                    (F.col("not_helpful_votes") + F.coalesce("_n", F.lit(0))).cast("int")
                    .alias("not_helpful_votes"))


def helpful_new_reviews(reviews: DataFrame, votes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Approved reviews written within ``bounds`` (one row: ``lo``, ``hi``) and how many readers found each helpful.

    A reader counts once for a review, and authors don't count for their own.
    Reviews without such a vote are left out.
    """
    new = within_bounds(reviews.filter(F.col("status") == "APPROVED"), bounds)
    liked = review_votes(new, votes, helpful_only=True).select("review_id", F.col("user_id").alias("reader")).distinct()
    shown = new.select(F.col("id").alias("review_id"), "shop_id", "product_id", "rating", F.col("user_id").alias("_author"))
    return (liked.join(shown, "review_id").filter(F.col("reader") != F.col("_author"))
            .groupBy("review_id", "shop_id", "product_id", "rating").agg(F.count(F.lit(1)).alias("helpful_readers")))
