"""Crime breakdowns by offence type, victim demographics and method."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.parsing import to_integer
from lodgewatch.functions.text import strip_ascii, upper_ascii
from lodgewatch.operators.combine import join_by_zip
from lodgewatch.operators.ranking import top_per_group
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

TOP_OFFENCES = 5
METHOD_MIN_SHARE = Fraction(1, 200)
METHOD_MIN_REPORTS = 5


def top_offences(events: DataFrame, k: int = TOP_OFFENCES) -> DataFrame:
    """Return the top `k` offence codes per zip, with their local `share` and its `lift` over their overall share.

    Each code is labelled with its most frequent description.
    """
    counts = (
        events.filter("crime_code IS NOT NULL")
        .groupBy("zip_code", "crime_code", "crime_description")
        .count()
    )
    counts = materialize(counts, "offence-counts")

    def sum_counts(alias: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("count").alias(alias))

    top_description_sql = "min(struct(-uses, crime_description)) FILTER (WHERE crime_description IS NOT NULL)"
    codes = sum_counts("uses", "crime_code", "crime_description").groupBy("crime_code")
    codes = codes.agg(
        F.sum("uses").alias("of_code"), F.expr(top_description_sql).alias("usual")
    )
    top = top_per_group(
        sum_counts("crimes", "zip_code", "crime_code"),
        ["zip_code"],
        [F.desc("crimes"), "crime_code"],
        k,
    )
    return (
        join_by_zip(top, sum_counts("of_zip", "zip_code"))
        .join(codes, "crime_code")
        .withColumns(
            {
                "share": F.expr("crimes / of_zip"),
                "usual_share": F.col("of_code") / sum_counts("all").scalar(),
            }
        )
        .withColumn("lift", F.col("share") / F.col("usual_share"))
        .select(
            "zip_code",
            "rank",
            "crime_code",
            "usual.crime_description",
            "crimes",
            "share",
            "lift",
        )
    )


def build_victim_cube(events: DataFrame) -> DataFrame:
    """Build a cube of crime counts and mean victim age by zip, sex and age band. Subtotals are labelled 'all'."""
    raw_counts = events.groupBy("zip_code", "vict_sex", "vict_age").agg(
        F.count("*").alias("crimes")
    )
    age_band_sql = """CASE
        WHEN age <= 17 THEN '1-17' WHEN age <= 34 THEN '18-34' WHEN age <= 64 THEN '35-64' WHEN age > 64 THEN '65+'
        ELSE 'unknown' END"""
    dimensions = ["zip_code", "sex", "age_band"]
    return (
        raw_counts.withColumns(
            {"sex": upper_ascii(strip_ascii("vict_sex")), "age": to_integer("vict_age")}
        )
        .withColumn("sex", F.expr("if(sex IN ('F', 'M'), sex, 'other')"))
        .withColumn("age", F.expr("if(age BETWEEN 1 AND 120, age, NULL)"))
        .withColumn("age_band", F.expr(age_band_sql))
        .cube(*dimensions)
        .agg(
            F.sum("crimes").alias("crimes"),
            F.expr(
                "sum(age * crimes) / sum(crimes) FILTER (WHERE age IS NOT NULL)"
            ).alias("mean_age"),
        )
        .fillna("all", dimensions)
    )


def find_frequent_method_sets(
    crimes: DataFrame,
    min_support: Fraction = METHOD_MIN_SHARE,
    min_reports: int = METHOD_MIN_REPORTS,
) -> DataFrame:
    """Mine frequent itemsets of method codes with FP-growth, over the bronze reports that have at least one code."""
    transactions = (
        crimes.select("dr_no", "mocodes")
        .filter(F.rlike("mocodes", F.lit(r"\S")))
        .distinct()
        .select(
            F.array_distinct(F.regexp_extract_all("mocodes", F.lit(r"\S+"), 0)).alias(
                "items"
            )
        )
    )
    transactions = materialize(transactions, "methods")
    report_count = max(transactions.count(), 1)
    min_count = max(min_reports, ceil(report_count * min_support))
    # Subtract 0.5 so that converting the support back to a count cannot round above min_count.
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / report_count, 1.0))
    return (
        fp_growth.fit(transactions)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .selectExpr(
            "array_join(sort_array(items), ' ') AS methods",
            "size(items) AS size",
            "freq AS reports",
            f"freq / {report_count} AS support",
        )
    )


def zip_top_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common offences per zip and how over-represented they are there."""
    return top_offences(JobInputs(spark, data_dir).crime_events)


def victim_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise victim demographics per zip, with all subtotals."""
    return build_victim_cube(JobInputs(spark, data_dir).crime_events)


def frequent_method_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of method codes in crime reports."""
    return find_frequent_method_sets(JobInputs(spark, data_dir).crimes)
