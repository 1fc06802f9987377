"""Incrementally aggregate comments per listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.text import null_to_text
from lodgewatch.operators.collect import collect_in_order
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.typed.transforms import COMMENT_VERSION_COLUMNS, parse_comments
from lodgewatch.schemas import COMMENT_COLUMNS, string_schema
from lodgewatch.scratch import materialize
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.streaming.job import StreamJob

_COMMENT_SCHEMA = "comment_id bigint, listing_id bigint, review_date date, reviewer_id bigint, comments string"
_SORT_COLUMNS = ("review_date", "comment_id")


class CommentCollector(StreamJob):
    """Maintains the latest version of each comment and an ordered array of comments per listing.

    New comments that sort after all existing ones are appended. A listing is recomputed only for late or edited ones.
    Comments are stored twice, bucketed by comment ID and by listing ID, so that neither lookup needs a full scan.
    """

    schema = string_schema(COMMENT_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._comments = KeyedTable(
            spark, self.path("comments"), _COMMENT_SCHEMA, ["comment_id"]
        )
        self._by_listing = KeyedTable(
            spark,
            self.path("comments_by_listing"),
            _COMMENT_SCHEMA,
            ["listing_id", "comment_id"],
            bucket_by=["listing_id"],
        )
        self._listings = KeyedTable(
            spark,
            self.path("listings"),
            "listing_id bigint, all_comments array<string>, last_review date, last_comment_id bigint",
            ["listing_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_comments(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest = materialize(
            self._comments.newer(batch, COMMENT_VERSION_COLUMNS, before=batch_id),
            "winners",
        )
        self._comments.merge(latest, batch_id)
        upserts = latest.selectExpr(
            *self._comments.columns, "false AS gone", "stored IS NULL AS is_new"
        )
        tombstones = latest.filter("stored.listing_id != listing_id").selectExpr(
            "stored.*", "true", "false"
        )
        changes = upserts.union(tombstones)
        self._by_listing.merge(changes, batch_id, remove_if=F.col("gone"))

        affected = materialize(self._affected_listings(changes, batch_id), "listings")
        comments = changes.join(
            affected.filter("extends"), "listing_id", "semi"
        ).select(self._comments.columns)
        comments = comments.union(
            self._by_listing.read(keys=affected.filter("NOT extends"))
        )
        comments = materialize(
            comments.withColumn("comments", null_to_text("comments")), "comments"
        )
        texts = collect_in_order(
            comments, "listing_id", "comments", _SORT_COLUMNS, "texts"
        )
        last_reviews = comments.groupBy("listing_id").agg(
            F.max(F.struct(*_SORT_COLUMNS)).alias("last")
        )
        aggregated = (
            affected.join(last_reviews, "listing_id", "left")
            .join(texts, "listing_id", "left")
            .selectExpr(
                "listing_id",
                "if(extends, concat(all_comments, texts), texts) AS all_comments",
                "last.review_date AS last_review",
                "last.comment_id AS last_comment_id",
            )
        )
        self._listings.merge(aggregated, batch_id, remove_if=F.isnull("all_comments"))

    def result(self) -> DataFrame:
        review_count = "bigint(size(all_comments)) AS reviews"
        return self._listings.read().selectExpr(
            "listing_id", "all_comments", review_count, "last_review"
        )

    def _affected_listings(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return each changed listing with an append-only flag (`extends`) and, if set, its existing comments."""
        changed = changes.groupBy("listing_id").agg(
            F.bool_and("is_new").alias("all_new"),
            F.min(F.struct(*_SORT_COLUMNS)).alias("first"),
        )
        is_append_only = "all_new AND last_comment_id IS NOT NULL AND first > struct(last_review, last_comment_id)"
        return changed.join(
            self._listings.read(batch_id, keys=changes).hint("merge"),
            "listing_id",
            "left",
        ).selectExpr(
            "listing_id",
            f"{is_append_only} AS extends",
            f"if({is_append_only}, all_comments, NULL) AS all_comments",
        )


def stream_comment_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each listing's aggregated comments as new, duplicate and edited comments arrive."""
    job = CommentCollector(spark, output_path(spark, output_dir, "comment_collector"))
    return job.backfill(JobInputs(spark, data_dir).comments)
