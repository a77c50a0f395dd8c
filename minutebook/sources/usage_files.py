"""The provider's monthly usage files, ``account-usage-YYYY-M.csv`` with M counted from zero."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import StringType, StructField, StructType

from minutebook.folders import Folder
from minutebook.functions.numbers import minutes_cell, sum_or_zero
from minutebook.functions.text import coalesce_text
from minutebook.operators.keyed import union_by_name
from minutebook.periods import USAGE_PREFIX, BillingPeriod
from minutebook.sinks.table import FORMAT_OPTIONS, create_empty_df
from minutebook.sources.schemas import TABLE_SCHEMAS

# Maps each of the six columns to its header in the provider's CSV.
HEADERS = {
    "organization_id": "Organization ID",
    "organization_name": "Organization name",
    "process_name": "Process name",
    "process_id": "Process ID",
    "total_minutes": "Process total run minutes used",
    "on_demand_minutes": "Process On-demand run minutes used",
}
MINUTE_COLUMNS = ("total_minutes", "on_demand_minutes")

_PERIOD_FILE_PATTERN = r"([0-9]{4})-([0-9]|1[01])\.csv"


class MissingUsageFile(FileNotFoundError):
    """Raised when a period's usage file is missing, since continuing would underbill every client."""


def parse_file_period(file_name: Column | str) -> Column:
    """Parse the calendar month (e.g. ``2024-01``) from a usage file name; null for other names."""
    pattern = rf"\A{USAGE_PREFIX}{_PERIOD_FILE_PATTERN}\z"
    year = regexp_extract(file_name, pattern, 1)
    month = regexp_extract(file_name, pattern, 2).try_cast("int") + 1
    return concat(year, lit("-"), lpad(month.cast("string"), 2, "0"))


def with_typed_minutes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: minutes_cell(col(column)) for column in MINUTE_COLUMNS}
    )


def get_period_lines(usage_exports: DataFrame, period: BillingPeriod) -> DataFrame:
    """Return the rows of one period's usage file, with the minute columns parsed as numbers."""
    return with_typed_minutes(
        usage_exports.where(col("file_name") == period.usage_file)
    )


def require_period(usage_exports: DataFrame, period: BillingPeriod) -> None:
    if get_period_lines(usage_exports, period).isEmpty():
        raise MissingUsageFile(period.usage_file)


def aggregate_monthly_minutes(usage_exports: DataFrame, key_column: str) -> DataFrame:
    """Sum ``minutes`` by ``period`` and ``key_column``, skipping files with unrecognized names."""
    return (
        usage_exports.groupBy("file_name", key_column)
        .agg(sum_or_zero(minutes_cell(col("total_minutes"))).alias("minutes"))
        .select(parse_file_period("file_name").alias("period"), key_column, "minutes")
        .where(col("period").isNotNull())
    )


def parse_usage_lines(usage_exports: DataFrame) -> DataFrame:
    """Parse each row's ``period`` and minutes, flagging non-empty minutes that fail to parse."""
    total_invalid, on_demand_invalid = (
        (coalesce_text(column) != "") & minutes_cell(col(column)).isNull()
        for column in MINUTE_COLUMNS
    )
    flagged = usage_exports.select(
        "row_id",
        "file_name",
        parse_file_period("file_name").alias("period"),
        *HEADERS,
        (total_invalid | on_demand_invalid).alias("has_bad_number"),
    )
    return with_typed_minutes(flagged)


def list_unrecognized_files(
    spark: SparkSession, folder: str, prefix: str = USAGE_PREFIX
) -> list[str]:
    """List the file names in a download folder that match no period, such as duplicate downloads."""
    return [
        name
        for name in Folder(spark, folder).names()
        if not _is_period_file(name, prefix)
    ]


def read_folder(
    spark: SparkSession,
    folder: str,
    period: BillingPeriod | None = None,
    prefix: str = USAGE_PREFIX,
) -> DataFrame:
    """Read a download folder's usage files, or one period's, into the ``usage_exports`` schema.

    ``prefix`` is the part of the file name before the year, such as the provider's account id.
    ``file_name`` is normalized to the default prefix, so downstream steps do not depend on it.

    The read fails on a missing folder or period, a header mismatch or a malformed row. Fields may
    contain line breaks, so the files are not splittable; a large month can instead be supplied as
    a directory of part files with the same name as the file.
    """
    downloads = Folder(spark, folder)
    required_name = (
        prefix + period.usage_file.removeprefix(USAGE_PREFIX) if period else ""
    )
    if not downloads.has(required_name):
        raise MissingUsageFile(f"{downloads.path}/{required_name}")
    candidate_names = [required_name] if period else downloads.names()
    file_names = [name for name in candidate_names if _is_period_file(name, prefix)]
    if not file_names:
        return create_empty_df(
            spark, StructType.fromDDL(TABLE_SCHEMAS["usage_exports"])
        )

    schema = StructType(
        [StructField(header, StringType()) for header in HEADERS.values()]
    )
    csv_options = {"enforceSchema": False, "mode": "FAILFAST", **FORMAT_OPTIONS["csv"]}

    def read_file(name: str) -> DataFrame:
        df = spark.read.csv(f"{downloads.path}/{name}", schema, **csv_options).toDF(
            *HEADERS
        )
        return df.select(
            lit(USAGE_PREFIX + name.removeprefix(prefix)).alias("file_name"), "*"
        )

    return union_by_name(*map(read_file, file_names)).select(
        monotonically_increasing_id().alias("row_id"), "*"
    )


def _is_period_file(name: str, prefix: str) -> bool:
    return re.fullmatch(re.escape(prefix) + _PERIOD_FILE_PATTERN, name) is not None
