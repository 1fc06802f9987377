"""Strict column projection and row filters for the silver layer."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lodgewatch.functions.geo import COORDINATE_COLUMNS, is_valid_location
from lodgewatch.functions.parsing import is_number, to_integer, to_number


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    rows: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> DataFrame:
    """Validate that all `columns` exist and return `rows`, so schema drift fails a job before it writes."""
    present = set(rows.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
    return rows


def select_and_rename(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`. All source columns must exist."""
    return (
        require_columns(rows, column_mapping)
        .select(*column_mapping)
        .toDF(*column_mapping.values())
    )


def drop_unparseable(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double, dropping rows where any of them is not numeric."""
    for name in columns:
        rows = rows.filter(is_number(name))
    return rows.withColumns({name: F.col(name).try_cast("double") for name in columns})


def is_missing(column: str, sentinels: Sequence[str] = ()) -> Column:
    """Check whether the value is null or a null sentinel string."""
    return F.isnull(column) | F.col(column).isin(list(sentinels))


def drop_missing(
    rows: DataFrame, column: str, sentinels: Sequence[str] = ()
) -> DataFrame:
    """Drop rows where the column is null or a null sentinel string."""
    return rows.filter(~is_missing(column, sentinels))


def keep_integer_keys(rows: DataFrame, column: str) -> DataFrame:
    """Keep rows whose key parses as an integer. The key column remains a string."""
    return rows.filter(to_integer(column).isNotNull())


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return rows.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions used in later filters.

    Spark would otherwise inline the expression into every predicate that uses it and push the copies down to the scan.
    It does not push these predicates below a generator, even one that yields a single row. A generator also starts a
    new codegen method, which keeps long transformation chains small enough for the JVM to compile.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(computed)),
    )


def _parse_coordinates(
    rows: DataFrame, latitude: str, longitude: str
) -> dict[str, Column]:
    types = dict(rows.dtypes)
    return {
        name: to_number(source) if types[source] == "string" else F.col(source)
        for name, source in zip(COORDINATE_COLUMNS, (latitude, longitude))
    }


def with_coordinates(
    rows: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Parse string or double columns into double `latitude` and `longitude`. Both are null for invalid locations."""
    is_valid = is_valid_location()
    parsed = rows.withColumns(_parse_coordinates(rows, latitude, longitude))
    return parsed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in COORDINATE_COLUMNS}
    )


def keep_valid_locations(
    rows: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Parse coordinates as in `with_coordinates` and keep only rows with a valid location."""
    return with_columns_no_pushdown(
        rows, _parse_coordinates(rows, latitude, longitude)
    ).filter(is_valid_location())
