"""Guest sentiment in six languages. Each comment is scored using only the lexicon of its detected language."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.cleaning import with_columns_no_pushdown
from lodgewatch.operators.combine import join_by_zip
from lodgewatch.operators.skew import repartition_evenly
from lodgewatch.plans.guests.lexicons import LEXICONS, UNSPACED_LANGUAGES
from lodgewatch.plans.guests.reviews import with_listing_column
from lodgewatch.plans.inputs import JobInputs

UNDETERMINED_LANGUAGE = "und"

# A negation flips the polarity of up to this many following words, stopping at the next punctuation mark.
NEGATION_WINDOW = 3

_LETTER_PATTERN = r"[\p{L}\p{M}]"


def _build_lexicon_pattern(language: str, *categories: str) -> str:
    """Build a regex for a language's terms in `categories`. Contractions such as n't may match as a word suffix."""
    entries = [
        entry
        for category in categories
        for entry in getattr(LEXICONS[language], category).split()
    ]
    alternation = "|".join(entries).replace("*", f"{_LETTER_PATTERN}*+")
    return (
        f"(?:{alternation})"
        if language in UNSPACED_LANGUAGES
        else f"(?:(?<!{_LETTER_PATTERN})|(?=n['’]t))(?:{alternation})(?!{_LETTER_PATTERN})"
    )


def _count_lexicon_matches(text_col: str, language: str, *categories: str) -> Column:
    return F.regexp_count(
        text_col, F.lit(_build_lexicon_pattern(language, *categories))
    )


def _detect_language(text_col: str) -> Column:
    """Detect the language by stop word count, falling back to sentiment term count. Break ties by `LEXICONS` order."""

    def get_best_match(*categories: str) -> Column:
        candidates = [
            F.struct(
                _count_lexicon_matches(text_col, language, *categories).alias("hits"),
                F.lit(-order).alias("order"),
            )
            for order, language in enumerate(LEXICONS)
        ]
        best = F.array_max(
            F.filter(F.array(*candidates), lambda candidate: candidate.hits > 0)
        )
        return F.get(F.lit(list(LEXICONS)), -best.order)

    return F.coalesce(
        get_best_match("common"),
        get_best_match("praise", "complaint"),
        F.lit(UNDETERMINED_LANGUAGE),
    )


def _apply_by_language(build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("language") == language, build_expr(language))
            for language in LEXICONS
        )
    )


def _extract_negated_phrases(language: str) -> Column:
    word_pattern = (
        rf"{_LETTER_PATTERN}{{1,2}}"
        if language in UNSPACED_LANGUAGES
        else f"{_LETTER_PATTERN}++"
    )
    phrase_pattern = rf"{_build_lexicon_pattern(language, 'negation')}(?:[^,.;!?，。！？]*?{word_pattern}){{1,{NEGATION_WINDOW}}}"
    return F.array_join(F.regexp_extract_all("lowered", F.lit(phrase_pattern), 0), " ")


def with_sentiment(rows: DataFrame, text_col: str) -> DataFrame:
    """Add the detected `language` and a `sentiment` score from -1 (all negative) to 1 (all positive).

    `sentiment` is null if no sentiment terms match, and `language` is 'und' if it cannot be detected.
    """

    def count_terms(column: str, category: str) -> Column:
        return _apply_by_language(
            lambda language: _count_lexicon_matches(column, language, category)
        )

    scored = with_columns_no_pushdown(rows, {"lowered": F.lower(text_col)})
    scored = with_columns_no_pushdown(scored, {"language": _detect_language("lowered")})
    scored = with_columns_no_pushdown(
        scored, {"negated": _apply_by_language(_extract_negated_phrases)}
    )
    scored = with_columns_no_pushdown(
        scored,
        {
            category: count_terms("lowered", category)
            for category in ("praise", "complaint")
        },
    )
    net_negated = count_terms("negated", "praise") - count_terms("negated", "complaint")
    polarity = F.try_divide(
        F.expr("praise - complaint") - 2 * net_negated, F.expr("praise + complaint")
    )
    return scored.select(*rows.columns, "language", polarity.alias("sentiment"))


def sentiment_by_zip(
    comments: DataFrame, listings: DataFrame, zip_figures: DataFrame
) -> DataFrame:
    """Aggregate typed comments by zip: total, `rated`, `positive` and `negative` counts, mean score and crime metrics.

    `coverage` holds the total and rated comment counts for each language.
    """
    comments_with_zip = with_listing_column(
        comments.dropna(subset="comments"), listings, "zip_code"
    )
    language_stats = (
        with_sentiment(repartition_evenly(comments_with_zip), "comments")
        .groupBy("zip_code", "language")
        .agg(
            F.count("*").alias("comments"),
            F.count("sentiment").alias("rated"),
            F.expr("count_if(sentiment > 0) AS positive"),
            F.expr("count_if(sentiment < 0) AS negative"),
            F.sum("sentiment").alias("total"),
        )
    )
    zip_sentiment = language_stats.groupBy("zip_code").agg(
        *(
            F.sum(name).alias(name)
            for name in ("comments", "rated", "positive", "negative")
        ),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_sentiment"),
        F.sort_array(F.collect_list(F.struct("language", "comments", "rated"))).alias(
            "coverage"
        ),
    )
    return join_by_zip(
        zip_sentiment, zip_figures.select("zip_code", "crimes", "mtbc_in_days"), "left"
    ).fillna(0, ["crimes"])


def comment_sentiment_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score guest sentiment per zip and join it with the mean time between crimes."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    return sentiment_by_zip(
        inputs.typed_comments, inputs.zipped_listings, inputs.zip_figures
    )
