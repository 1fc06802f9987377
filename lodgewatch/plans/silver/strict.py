"""All-or-nothing refreshes with per-run metrics. A failed download never overwrites valid tables."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.config import PipelineConfig
from lodgewatch.operators.combine import union_all
from lodgewatch.plans.bronze.landing import FailedDownloadError
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.refresh import run_pipeline
from lodgewatch.schemas import DATASETS, FEED_COLUMNS
from lodgewatch.scratch import materialize, store
from lodgewatch.sources import files
from lodgewatch.sources.csv_folders import read_csv
from lodgewatch.sources.feeds import validate_feed_files, unpack

log = logging.getLogger(__name__)

FIRST_RUN_ON = date(2024, 7, 4)

_METRIC_COLUMNS = ("bad_files", "bronze_rows", "silver_rows")


def attempt_refresh(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Run the pipeline and return each dataset's `published` flag, `bad_files` count and current row counts."""
    try:
        published, rejected_df = True, run_pipeline(spark, config).rejected_files
    except FailedDownloadError as exc:
        log.warning("%s", exc)
        published, rejected_df = False, exc.rejected_files

    metric_dfs = [
        spark.range(1).select(F.explode(F.lit(list(config.datasets))).alias("dataset"))
    ]
    for name, dataset in config.datasets.items():
        tables = {"bad_files": rejected_df.filter(F.col("dataset") == name)}
        if files.exists(spark, dataset.bronze):
            tables["bronze_rows"] = read_csv(spark, dataset.bronze, FEED_COLUMNS[name])
        if files.exists(spark, dataset.silver):
            tables["silver_rows"] = spark.read.format(config.silver_format).load(
                dataset.silver
            )
        metric_dfs += [
            df.selectExpr(f"'{name}' AS dataset", f"'{metric}' AS figure")
            for metric, df in tables.items()
        ]
    totals = (
        F.count_if(F.col("figure") == metric).alias(metric)
        for metric in _METRIC_COLUMNS
    )
    return materialize(
        union_all(metric_dfs)
        .groupBy("dataset")
        .agg(F.lit(published).alias("published"), *totals),
        "run",
    )


def refresh_sequentially(
    spark: SparkSession, config: PipelineConfig, batches: Iterable[DataFrame]
) -> DataFrame:
    """Call `attempt_refresh` for each batch of downloads, reusing the output paths and numbering `run` from 1."""
    reports = (
        attempt_refresh(spark, replace(config, feed_files=store(df, "downloads")))
        for df in batches
    )
    return union_all(
        report.select(F.lit(run).alias("run"), "*")
        for run, report in enumerate(reports, start=1)
    )


def strict_feed_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from the early valid downloads, then all downloads, then all valid ones. An invalid file aborts a run."""
    downloads_df = (
        JobInputs(spark, data_dir)
        .table("feed_files")
        .filter(F.col("dataset").isin(*DATASETS))
    )
    valid_ids_df = materialize(
        validate_feed_files(unpack(downloads_df))
        .filter("outcome = 'ok'")
        .select("file_id"),
        "sound-files",
    )
    valid_df = downloads_df.join(valid_ids_df, "file_id", "semi")
    config = PipelineConfig.for_folders(data_dir, output_path(spark, output_dir))
    return refresh_sequentially(
        spark,
        config,
        [
            valid_df.filter(f"date(fetched_at) < date'{FIRST_RUN_ON}'"),
            downloads_df,
            valid_df,
        ],
    )
