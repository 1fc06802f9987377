"""Streaming ingestion of feed files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import union_all
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.schemas import DATASETS, FEED_COLUMNS
from lodgewatch.session import run_concurrently
from lodgewatch.sources import files
from lodgewatch.sources.append_table import AppendTable, batch_path
from lodgewatch.sources.csv_folders import overwrite_csv, read_csv
from lodgewatch.sources.feeds import FEED_FILE_SCHEMA, ValidatedFeeds, unpack
from lodgewatch.streaming.job import StreamJob


class FeedLoader(StreamJob):
    """Loads each distinct valid file once. `ledger` records every file's validation outcome and the action taken."""

    schema = FEED_FILE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = AppendTable(
            spark,
            self.path("ledger"),
            "file_id bigint, dataset string, url string, digest string, outcome string, action string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("digest", F.sha2("content", 256))

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        feeds = ValidatedFeeds(unpack(batch_df))
        dedup_keys = ["dataset", "digest"]
        deduped_df = (
            feeds.files.filter("outcome = 'ok'")
            .groupBy(*dedup_keys)
            .agg(F.min("file_id").alias("file_id"))
        )
        new_files_df = deduped_df.join(
            self.ledger.read(before=batch_number).filter("action = 'loaded'"),
            dedup_keys,
            "anti",
        )
        action_expr = "CASE WHEN is_new THEN 'loaded' WHEN outcome = 'ok' THEN 'skipped' ELSE 'rejected' END"
        flagged_df = feeds.files.join(
            new_files_df.selectExpr("file_id", "true AS is_new"), "file_id", "left"
        )
        ledger_entries_df = self.ledger.append(
            flagged_df.withColumn("action", F.expr(action_expr)), batch_number
        )
        files_to_load_df = feeds.files.join(
            ledger_entries_df.filter("action = 'loaded'"), "file_id", "semi"
        )

        def write_bronze_batch(dataset: str) -> None:
            overwrite_csv(
                feeds.records(dataset, files_to_load_df),
                batch_path(self.path("bronze", dataset), batch_number),
            )

        run_concurrently(self.spark, write_bronze_batch, DATASETS)

    def bronze(self, dataset: str) -> DataFrame:
        """Read all records loaded into bronze for the dataset."""
        return read_csv(
            self.spark, self.path("bronze", dataset), FEED_COLUMNS[dataset]
        ).drop("batch")

    def result(self) -> DataFrame:
        """Per dataset seen: its files, what became of them, and the records in its bronze folder."""
        record_dfs = [
            self.bronze(dataset).select(F.lit(dataset).alias("dataset"))
            for dataset in DATASETS
            if files.exists(self.spark, self.path("bronze", dataset))
        ]
        return (
            union_all([self.ledger.read().select("dataset", "action"), *record_dfs])
            .groupBy("dataset")
            .agg(
                F.count("action").alias("files"),
                *(
                    F.count_if(F.col("action") == action).alias(action)
                    for action in ("rejected", "loaded", "skipped")
                ),
                F.count_if(F.isnull("action")).alias("records"),
            )
        )


def stream_feed_to_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream downloaded feed files into bronze, loading each distinct file exactly once across restarts."""
    job = FeedLoader(spark, output_path(spark, output_dir, "feed_loader"))
    return job.backfill(JobInputs(spark, data_dir).table("feed_files"))
