"""Schema drift detection for source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.sources.feeds import expected_header, validate_feed_files, unpack
from lodgewatch.sources.tables import read_table


def detect_schema_drift(validated_files: DataFrame) -> DataFrame:
    """Compare each header in a known dataset's readable files to the expected one, with first and last seen times.

    Files with `missing` columns are rejected. Files with `extra` or `reordered` columns are still loaded.
    """
    observed_headers = (
        validated_files.filter(
            "outcome IN ('ok', 'bad_csv', 'missing_column') AND header IS NOT NULL"
        )
        .groupBy("dataset", "header")
        .agg(
            F.count("*").alias("files"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    expected = expected_header("dataset")
    return observed_headers.filter(expected.isNotNull()).withColumns(
        {
            "missing": F.array_except(expected, "header"),
            "extra": F.array_except("header", expected),
            "reordered": F.array_intersect("header", expected)
            != F.array_intersect(expected, "header"),
        }
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header observed for each feed, with its missing, extra or reordered columns."""
    return detect_schema_drift(
        validate_feed_files(unpack(read_table(spark, data_dir, "feed_files")))
    )
