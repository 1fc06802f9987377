"""Hedonic price model: the nightly price is a base price multiplied by one factor per listing feature.

Factors are fitted stagewise, each on the residuals of the previous features. They are stored as lookup tables rather
than vectors, so feature cardinality can be as high as the number of hosts. Log prices use fixed-point integers, which
makes sums, and therefore predictions, independent of partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_by_zip, join_lookup
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.plans.typed.transforms import build_typed_listings
from lodgewatch.scratch import materialize

# Features in fitting order, from coarsest to most granular.
FEATURE_EXPRESSIONS = {
    "room_type": "room_type",
    "bedrooms": r"regexp_extract(lower(name), '\\b([0-9]{1,2}(?= ?(?:br|bedrooms?)\\b)|studio)', 1)",
    "quietness": "floor(2 * ln(1 + mtbc_in_days))",
    "neighbourhood": "neighbourhood",
    "zip_code": "zip_code",
    "stay": "floor(log2(greatest(minimum_nights, 1)))",
}

# Pseudo-count of zero-residual listings, which shrinks the factors of rare feature values towards 1.
PRIOR_LISTINGS = 3
# Clip log-price residuals to this magnitude to limit the influence of outliers in host-entered prices.
MAX_RESIDUAL = 1.5
HOLD_OUT_EVERY = 5
_FIXED_POINT_SCALE = 1_000_000


def predict_prices(listings: DataFrame, zip_figures: DataFrame) -> DataFrame:
    """Add `predicted_price` to typed listings with a `name` column, training on rows with a non-null `known_price`."""
    features_df = join_by_zip(
        listings, zip_figures.select("zip_code", "mtbc_in_days"), "left"
    ).selectExpr(
        *listings.columns,
        f"floor(ln(known_price) * {_FIXED_POINT_SCALE}) AS known",
        *(f"{expr} AS trait_{name}" for name, expr in FEATURE_EXPRESSIONS.items()),
    )
    features_df = materialize(features_df, "traits")
    fitted = features_df.withColumn(
        "fit", F.lit(features_df.selectExpr("sum(known) div count(known)").first()[0])
    )

    limit = int(MAX_RESIDUAL * _FIXED_POINT_SCALE)
    effect = F.expr(
        f"sum(greatest(-{limit}, least({limit}, known - fit))) div (count(*) + {PRIOR_LISTINGS}) AS effect"
    )
    for feature_col in (f"trait_{name}" for name in FEATURE_EXPRESSIONS):
        effects = fitted.filter("known IS NOT NULL").groupBy(feature_col).agg(effect)
        fitted = join_lookup(fitted, effects, [feature_col], "left")
        fitted = fitted.withColumn("fit", F.expr("fit + coalesce(effect, 0)")).drop(
            "effect"
        )
    return fitted.selectExpr(
        *listings.columns, f"exp(fit / {_FIXED_POINT_SCALE}) AS predicted_price"
    )


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the priced listings and predict nightly prices for the 20% holdout set."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    priced = build_typed_listings(
        inputs.addressed("listings"), keep=["zip_code", "name"]
    ).dropna(subset="price")
    is_train = F.col("listing_id") % HOLD_OUT_EVERY != 0
    predictions = predict_prices(
        priced.withColumn("known_price", F.when(is_train, F.col("price"))),
        inputs.zip_figures,
    )
    return predictions.filter("known_price IS NULL").select(
        "listing_id", "price", "predicted_price"
    )
