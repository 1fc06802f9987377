"""Build a star schema from the silver tables: daily crime facts with zip, offence and day dimensions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_by_zip, union_all
from lodgewatch.operators.running import running_sum, with_running_aggregates
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.transforms import build_silver
from lodgewatch.schemas import DATASETS
from lodgewatch.scratch import materialize
from lodgewatch.session import run_concurrently
from lodgewatch.sources import files
from lodgewatch.sources.tables import overwrite_table

# Surrogate key for an unknown offence or day.
UNKNOWN_KEY = 0


class ReferentialIntegrityError(ValueError):
    """Raised when a fact does not match exactly one row of a dimension."""


class StarSchema(NamedTuple):
    """A fact table of foreign keys and distinct report counts, and its three dimension tables."""

    facts: DataFrame
    zips: DataFrame
    offences: DataFrame
    days: DataFrame

    def check(self) -> None:
        """Raise `ReferentialIntegrityError` unless every fact matches exactly one row of each dimension."""
        dimensions = {
            "zip_key": self.zips,
            "offence_key": self.offences,
            "day_key": self.days,
        }
        all_keys = union_all(
            table.selectExpr(
                f"'{key}' AS dimension",
                f"{key} AS key",
                f"{table is dimension} AS defines",
            )
            for key, dimension in dimensions.items()
            for table in (self.facts, dimension)
        )
        match_counts = all_keys.groupBy("dimension", "key").agg(
            F.count_if("defines").alias("matches")
        )
        if violation := match_counts.filter("matches != 1").first():
            raise ReferentialIntegrityError(
                f"{violation.dimension} {violation.key} has {violation.matches} rows in its dimension."
            )

    def joined(self) -> DataFrame:
        """Join the facts to their dimensions, adding a zero-count row for each zip with no facts."""
        enriched_facts = self.facts.join(self.offences, "offence_key").join(
            self.days, "day_key"
        )
        unmatched_zips = self.zips.join(
            self.facts.select("zip_key").distinct(), "zip_key", "anti"
        )
        denormalized = union_all(
            [enriched_facts.join(self.zips, "zip_key"), unmatched_zips]
        )
        columns = (
            "zip_key",
            "offence_key",
            "day_key",
            *self.zips.columns[1:],
            "crime_code",
            "day",
            "crimes",
        )
        return denormalized.fillna(
            {"offence_key": UNKNOWN_KEY, "day_key": UNKNOWN_KEY, "crimes": 0}
        ).select(*columns)


def build_star_schema(
    listings: DataFrame, crimes: DataFrame, comments: DataFrame
) -> StarSchema:
    """Build the star schema from the three silver tables.

    Zips and offences get sequential surrogate keys from 1 in sort order. Day keys use the format yyyyMMdd.
    """
    daily_counts = crimes.groupBy(
        "zip_code", "mtbc_in_days", "crime_code", F.expr("date(occur_timestamp) AS day")
    )
    daily_counts = materialize(
        daily_counts.agg(F.count_distinct("id_crime").alias("crimes")), "daily-crimes"
    )
    daily_counts = daily_counts.withColumn(
        "day_key",
        F.expr(
            f"coalesce(year(day) * 10000 + month(day) * 100 + day(day), {UNKNOWN_KEY})"
        ),
    )

    comment_counts = comments.select(
        F.col("listing_id").alias("id"), F.array_size("all_comments").alias("comments")
    )
    listing_stats = (
        listings.select("zip_code", "id").distinct().join(comment_counts, "id", "left")
    )
    zips = (
        union_all([listing_stats, daily_counts.select("zip_code", "mtbc_in_days")])
        .groupBy("zip_code")
        .agg(
            F.count("id").alias("listings"),
            F.zeroifnull(F.sum("comments")).alias("comments"),
            F.max("mtbc_in_days").alias("mtbc_in_days"),
        )
    )
    zips = materialize(
        _with_surrogate_key(materialize(zips, "zips"), "zip_code", "zip_key"), "zips"
    )
    offences = materialize(
        _with_surrogate_key(
            daily_counts.select("crime_code").distinct(), "crime_code", "offence_key"
        ),
        "offences",
    )

    keyed_counts = join_by_zip(daily_counts, zips.select("zip_code", "zip_key"))
    keyed_counts = keyed_counts.join(
        offences.toDF("offence_key", "code"), F.expr("crime_code <=> code")
    )
    facts = keyed_counts.select("zip_key", "offence_key", "day_key", "crimes")
    return StarSchema(
        facts, zips, offences, daily_counts.select("day_key", "day").distinct()
    )


def publish_star_schema(star: StarSchema, output_dir: str) -> StarSchema:
    """Overwrite the four tables under `output_dir`, then validate and return the stored tables."""
    tables = star._asdict()

    def publish_table(name: str) -> DataFrame:
        return overwrite_table(tables[name], files.join(output_dir, name))

    stored = StarSchema(
        **run_concurrently(star.facts.sparkSession, publish_table, tables)
    )
    stored.check()
    return stored


def _with_surrogate_key(rows: DataFrame, natural_key: str, key: str) -> DataFrame:
    ranked = with_running_aggregates(
        rows,
        [],
        [natural_key],
        {"before": running_sum(F.isnotnull(natural_key).cast("int"))},
    )
    return ranked.selectExpr(
        f"int(if({natural_key} IS NULL, {UNKNOWN_KEY}, before + 1)) AS {key}",
        *rows.columns,
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily crime facts with zip, offence and day dimensions for dashboards, and return them joined."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    silver = {
        dataset: build_silver(
            dataset, inputs.trimmed(dataset), inputs.addresses("crimes")
        )
        for dataset in DATASETS
    }
    return publish_star_schema(
        build_star_schema(**silver), output_path(spark, output_dir, "gold")
    ).joined()
