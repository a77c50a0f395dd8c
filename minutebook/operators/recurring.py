"""Flatten recurring invoice templates and project the invoices they will generate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_add,
    date_diff,
    dayofmonth,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    posexplode_outer,
    sequence,
    when,
    zeroifnull,
)

from minutebook.functions.dates import day_in_month, month_index

_DAYS_PER_INTERVAL = {"Daily": 1, "Weekly": 7}
_MONTHS_PER_INTERVAL = {"Monthly": 1, "Yearly": 12}


def _select_templates(invoices: DataFrame) -> DataFrame:
    return invoices.where(col("recurring_info").isNotNull()).select(
        col("id").alias("template_id"),
        col("customer_ref.value").alias("customer_id"),
        col("recurring_info.name").alias("template_name"),
        "recurring_info.active",
        "recurring_info.schedule_info.*",
        "total_amt",
        "line_items",
    )


def explode_template_lines(invoices: DataFrame) -> DataFrame:
    """Return one row per template line, with its schedule. Empty templates get ``line_no`` 0."""
    exploded_line = posexplode_outer("line_items").alias("position", "line")
    lines = _select_templates(invoices).select("*", exploded_line)
    return lines.select(
        "template_id",
        zeroifnull(col("position") + 1).alias("line_no"),
        "customer_id",
        "template_name",
        "active",
        "interval_type",
        "num_interval",
        "day_of_month",
        "start_date",
        "line.detail_type",
        "line.amount",
        col("line.sales_item_line_detail.item_ref.value").alias("item_id"),
        "line.sales_item_line_detail.unit_price",
        "line.sales_item_line_detail.qty",
    )


def _schedule_error_reason() -> Column:
    is_known_interval = col("interval_type").isin(
        *_DAYS_PER_INTERVAL, *_MONTHS_PER_INTERVAL
    )
    return (
        when(col("start_date").isNull(), "no_start_date")
        .when(zeroifnull("num_interval") < 1, "bad_interval_count")
        .when(~is_known_interval.eqNullSafe(True), "unknown_interval_type")
    )


def find_invalid_schedules(invoices: DataFrame) -> DataFrame:
    """Return active templates whose schedule cannot generate invoices, with the ``reason``."""
    active = _select_templates(invoices).where("active").drop("line_items")
    return active.withColumn("reason", _schedule_error_reason()).where(
        col("reason").isNotNull()
    )


def project_invoices(invoices: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Project each active template's billing dates from ``from_date`` to ``to_date``, inclusive.

    Occurrence numbers within the range are computed directly from the days or months since the
    template's start date, so cost is independent of template age and short months cause no date drift.
    """
    start = col("start_date")
    interval_type = col("interval_type")
    is_month_based = interval_type.isin(*_MONTHS_PER_INTERVAL)
    units = _DAYS_PER_INTERVAL | _MONTHS_PER_INTERVAL
    units_per_interval = map_from_arrays(lit(list(units)), lit(list(units.values())))
    stride = units_per_interval[interval_type] * col("num_interval").cast("bigint")

    def intervals_until(day: date) -> Column:
        months = month_index(lit(day)) - month_index(start)
        return (
            when(is_month_based, months).otherwise(date_diff(lit(day), start)) / stride
        )

    min_index = greatest(ceil(intervals_until(from_date)), lit(0))
    max_index = floor(intervals_until(to_date))
    offset = (col("occurrence") * stride).cast("int")
    day = when(col("day_of_month") >= 1, col("day_of_month")).otherwise(
        dayofmonth(start)
    )
    bill_date = when(
        is_month_based, day_in_month(add_months(start, offset), day)
    ).otherwise(date_add(start, offset))
    return (
        _select_templates(invoices)
        .where(col("active") & _schedule_error_reason().isNull())
        .withColumn(
            "occurrence",
            explode(when(min_index <= max_index, sequence(min_index, max_index))),
        )
        .withColumn("bill_date", bill_date)
        .where(col("bill_date").between(greatest(start, lit(from_date)), to_date))
        .withColumn("amount", zeroifnull("total_amt"))
        .select("template_id", "bill_date", "customer_id", "amount")
    )
