"""CSV exports of the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.transforms import (
    SILVER_COLUMN_MAPPING,
    validate_feed_columns,
)
from lodgewatch.schemas import COMMENT_COLUMNS
from lodgewatch.sources import files
from lodgewatch.sources.csv_folders import (
    overwrite_csv,
    overwrite_partitioned_csv,
    overwrite_single_file_partitions,
    read_csv,
)
from lodgewatch.sources.tables import overwrite_table

_AREA_NAMES_PATH = "_legend/areas"


def archive_comments(comments: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the comments as gzip CSV, then read them back and return the result."""
    overwrite_csv(
        validate_feed_columns(comments, "comments").select(*COMMENT_COLUMNS),
        path,
        compression="gzip",
    )
    return read_csv(comments.sparkSession, path, COMMENT_COLUMNS)


def export_by_area(
    crimes: DataFrame, path: str, single_file_per_area: bool = True
) -> None:
    """Overwrite `path` with the crime feed's silver columns, partitioned by police area.

    Area values that are not short, simple names are hashed to produce directory names that are safe on any file system.
    A hidden lookup table next to the partitions maps them back to the original values. If the consumer accepts multiple
    files per area, pass `single_file_per_area=False` so that large areas can be written in parallel.
    """
    area_expr = "coalesce(nullif(area, ''), 'unknown')"
    partition_expr = rf"if({area_expr} RLIKE '^[0-9a-z-]{{1,40}}\\z', {area_expr}, concat('x_', sha2({area_expr}, 224))) AS area"
    rename_exprs = (
        f"{bronze_col} AS {silver_col}"
        for bronze_col, silver_col in SILVER_COLUMN_MAPPING["crimes"].items()
    )
    write = (
        overwrite_single_file_partitions
        if single_file_per_area
        else overwrite_partitioned_csv
    )
    write(
        validate_feed_columns(crimes, "crimes").selectExpr(
            *rename_exprs, partition_expr
        ),
        path,
        "area",
    )
    area_lookup = (
        crimes.selectExpr(f"{area_expr} AS area")
        .distinct()
        .selectExpr(partition_expr, "area AS area_text")
    )
    overwrite_table(area_lookup, files.join(path, _AREA_NAMES_PATH))


def build_export_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the file count, record count, and minimum and maximum report ID for each area in an export."""
    exported = read_csv(
        spark, path, [*SILVER_COLUMN_MAPPING["crimes"].values(), "area"]
    )
    return (
        exported.selectExpr("area", "id_crime", "_metadata.file_name")
        .groupBy("area")
        .agg(
            F.count_distinct("file_name").cast("int").alias("files"),
            F.count("*").alias("records"),
            F.min("id_crime").alias("first_id"),
            F.max("id_crime").alias("last_id"),
        )
        .join(spark.read.parquet(files.join(path, _AREA_NAMES_PATH)), "area")
        .selectExpr("area_text AS area", "files", "records", "first_id", "last_id")
    )


def bronze_comments_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the free-text comments through gzip CSV without splitting, losing or altering any record."""
    return archive_comments(
        JobInputs(spark, data_dir).comments,
        output_path(spark, output_dir, "comments_archive"),
    )


def crimes_export_by_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the crime feed's silver columns as exactly one CSV file per police area and return the manifest."""
    path = output_path(spark, output_dir, "crimes_by_area")
    export_by_area(JobInputs(spark, data_dir).crimes, path)
    return build_export_manifest(spark, path)
