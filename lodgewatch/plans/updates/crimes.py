"""Merge new, corrected and withdrawn reports into the stored crime feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.parsing import parse_date
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.ranking import drop_duplicates_by_key, first_per_group
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.schemas import CRIME_COLUMNS, CRIME_UPDATE_SCHEMA, string_schema
from lodgewatch.scratch import materialize
from lodgewatch.sources.deliveries import split_into_batches
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.sources.partitioned_table import PartitionedTable

# Sort key for selecting the latest version of a report (descending). Both columns are null in the initial export.
REPORT_VERSION_COLUMNS = ("received_at", "update_id")


def deduplicate_reports(crimes_df: DataFrame) -> DataFrame:
    """Deduplicate the crime feed by report number."""
    return drop_duplicates_by_key(crimes_df.select(*CRIME_COLUMNS), "dr_no")


def as_initial_versions(reports_df: DataFrame) -> DataFrame:
    """Convert initial export rows to updates with null version columns, so that any real update supersedes them."""
    return reports_df.selectExpr(
        "*",
        "bigint(NULL) AS update_id",
        "cast(NULL AS timestamp_ntz) AS received_at",
        "false AS withdrawn",
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each report."""
    return first_per_group(
        updates_df, ["dr_no"], [F.desc(name) for name in REPORT_VERSION_COLUMNS]
    )


class CrimeStore:
    """Stores the latest version of each report. Withdrawals are kept as tombstones so stale updates cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, CRIME_UPDATE_SCHEMA, ["dr_no"])

    def load(self, crimes_df: DataFrame) -> None:
        """Overwrite the table from a full export."""
        self._table.overwrite(as_initial_versions(deduplicate_reports(crimes_df)))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of updates. The merge is idempotent and handles out-of-order batches."""
        self._table.merge(self._table.newer(updates_df, REPORT_VERSION_COLUMNS))

    def read(self) -> DataFrame:
        """Return the reports that are not withdrawn, each with its latest update_id (null if never updated)."""
        return (
            self._table.read()
            .filter("NOT withdrawn")
            .select(*CRIME_COLUMNS, "update_id")
        )


def _month_partition(date_column: str) -> Column:
    return F.when(
        F.isnotnull(parse_date(date_column)), F.substring(date_column, 1, 7)
    ).otherwise("unknown")


def open_monthly_crimes(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the crime table partitioned by month of occurrence. Missing or invalid dates go to 'unknown'."""
    return PartitionedTable(
        spark, path, string_schema(CRIME_COLUMNS), "month", _month_partition("date_occ")
    )


def update_month_partitions(
    table: PartitionedTable, updates_df: DataFrame
) -> DataFrame:
    """Apply all updates since the export to an `open_monthly_crimes` table, rewriting only changed partitions.

    Returns each month's report counts before and after, and the number of reports added, removed and changed.
    """
    report_struct = f"struct({', '.join(CRIME_COLUMNS)})"
    incoming_df = get_latest_updates(updates_df).selectExpr(
        "dr_no", f"if(withdrawn, NULL, {report_struct}) AS new"
    )
    updated_keys_df = updates_df.select("dr_no").distinct()
    existing_df = (
        table.read()
        .join(updated_keys_df, "dr_no", "semi")
        .selectExpr("dr_no", f"{report_struct} AS old")
    )
    changes_df = materialize(
        incoming_df.join(existing_df, "dr_no", "left").filter("NOT old <=> new"),
        "revisions",
    )
    old_df, new_df = (
        changes_df.filter(F.isnotnull(side)).select(f"{side}.*")
        for side in ("old", "new")
    )

    def count_by_month(name: str) -> DataFrame:
        return (
            table.with_partition_column().groupBy("month").agg(F.count("*").alias(name))
        )

    counts_before_df = materialize(count_by_month("reports_before"), "month-sizes")
    if changed_months := table.partitions_of(old_df.union(new_df)):
        table.replace(
            changed_months,
            table.read(changed_months)
            .join(changes_df, "dr_no", "anti")
            .unionByName(new_df),
        )

    transitions_df = changes_df.select(
        *(
            F.when(F.isnotnull(side), _month_partition(f"{side}.date_occ")).alias(
                f"{side}_month"
            )
            for side in ("old", "new")
        )
    ).withColumn("stays", F.expr("int(old_month <=> new_month)"))
    metric_dfs = [
        counts_before_df,
        count_by_month("reports_after"),
        transitions_df.selectExpr(
            "new_month AS month", "1 - stays AS added", "stays AS changed"
        ),
        transitions_df.selectExpr("old_month AS month", "1 - stays AS removed"),
    ]
    metric_columns = ("reports_before", "reports_after", "added", "removed", "changed")
    by_month = union_all(metric_dfs).filter("month IS NOT NULL").groupBy("month")
    return by_month.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    )


def crimes_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the crime feed, upsert its updates in two batches, then replay the first batch."""
    inputs = JobInputs(spark, data_dir)
    store = CrimeStore(spark, output_path(spark, output_dir, "crimes_current"))
    store.load(inputs.crimes)
    batches = split_into_batches(inputs.table("crime_updates"), 2)
    for batch in batches + batches[:1]:
        store.merge(batch)
    return store.read()


def crime_month_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the crime feed partitioned by month, apply its updates and return change counts for each month."""
    inputs = JobInputs(spark, data_dir)
    table = open_monthly_crimes(
        spark, output_path(spark, output_dir, "crimes_by_month")
    )
    table.overwrite(deduplicate_reports(inputs.crimes))
    return update_month_partitions(table, inputs.table("crime_updates"))
