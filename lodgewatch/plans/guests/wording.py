"""Keyword and TF-IDF analysis of guest comments. All transforms expect typed comments and scan their full text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.text import words
from lodgewatch.operators.combine import join_by_zip, join_lookup
from lodgewatch.operators.ranking import top_per_group
from lodgewatch.plans.guests.reviews import with_listing_column
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

UNSAFE_KEYWORDS = (
    "unsafe",
    "dangerous",
    "sketchy",
    "crime",
    "theft",
    "stolen",
    "robbed",
    "police",
)
SAFE_KEYWORDS = ("safe", "secure")
NUM_DISTINCTIVE_WORDS = 10
MIN_WORD_LENGTH = 3


def count_safety_mentions(
    comments: DataFrame, listings: DataFrame, zip_figures: DataFrame
) -> DataFrame:
    """Count comments with any unsafe keyword and comments with only safe keywords per zip, and join crime metrics."""

    def contains_any(keywords: Sequence[str]) -> Column:
        return F.arrays_overlap("words", F.lit(list(keywords)))

    comments_with_zip = with_listing_column(
        comments.filter("comments IS NOT NULL"), listings, "zip_code"
    )
    mention_counts = (
        comments_with_zip.select("zip_code", words(F.lower("comments")).alias("words"))
        .select(
            "zip_code",
            contains_any(UNSAFE_KEYWORDS).alias("worried"),
            contains_any(SAFE_KEYWORDS).alias("calm"),
        )
        .groupBy("zip_code")
        .agg(
            F.count("*").alias("comments"),
            F.count_if("worried").alias("worried"),
            F.count_if(F.expr("calm AND NOT worried")).alias("reassured"),
        )
        .withColumn("worried_share", F.expr("worried / comments"))
    )
    return join_by_zip(
        mention_counts, zip_figures.select("zip_code", "crimes", "mtbc_in_days"), "left"
    ).fillna(0, ["crimes"])


def find_distinctive_words(
    comments: DataFrame, listings: DataFrame, k: int = NUM_DISTINCTIVE_WORDS
) -> DataFrame:
    """Return the top `k` words by TF-IDF for each neighbourhood, treating all its comments as one document."""
    term_counts = (
        with_listing_column(comments, listings, "neighbourhood")
        .select(
            "neighbourhood", F.explode(words("comments", MIN_WORD_LENGTH)).alias("word")
        )
        .groupBy("neighbourhood", F.lower("word").alias("word"))
        .agg(F.count("*").alias("uses"))
    )
    term_counts = materialize(term_counts, "word-uses")
    num_documents = term_counts.agg(F.count_distinct("neighbourhood")).scalar()
    idf = (
        term_counts.groupBy("word")
        .count()
        .select("word", F.ln(num_documents / F.col("count")).alias("rarity"))
    )
    tf_idf = join_lookup(term_counts, idf.filter("rarity > 0"), ["word"]).withColumn(
        "score", F.expr("uses * rarity")
    )
    top_words = top_per_group(
        tf_idf, ["neighbourhood"], [F.round("score", 9).desc(), "word"], k
    )
    return top_words.select("neighbourhood", "rank", "word", "uses", "score")


def comment_safety_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare safety mentions in guest comments with recorded crime for each zip."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    return count_safety_mentions(
        inputs.typed_comments, inputs.zipped_listings, inputs.zip_figures
    )


def neighbourhood_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words in each neighbourhood's comments."""
    inputs = JobInputs(spark, data_dir)
    return find_distinctive_words(inputs.typed_comments, inputs.typed_listings)
