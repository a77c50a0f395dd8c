"""Validation checks and revenue reports for invoices posted in the accounting system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from minutebook.functions.dates import month_key
from minutebook.functions.fields import filter_records
from minutebook.functions.numbers import MONEY_SUM, money_total, sum_or_zero
from minutebook.functions.text import coalesce_text
from minutebook.operators.graphs import find_roots
from minutebook.operators.invoicing import SALES_LINE
from minutebook.operators.keyed import join_skewed_to_aggregate, union_by_name
from minutebook.sinks.scratch import materialize


def filter_dated_invoices(invoices: DataFrame) -> DataFrame:
    """Keep dated invoices and add ``customer_id``. Recurring templates have no date."""
    dated = invoices.where(col("txn_date").isNotNull())
    return dated.withColumn("customer_id", col("customer_ref.value"))


def _sales_lines() -> Column:
    return filter_records("line_items", "detail_type", SALES_LINE)


def audit_line_items(invoices: DataFrame) -> DataFrame:
    """Check each total against its sales lines, and each line against quantity times price.

    Lines are aggregated within each row using array functions, which avoids a shuffle.
    """

    def is_mispriced(line: Column) -> Column:
        detail = line["sales_item_line_detail"]
        return line["amount"] != F.round(detail["qty"] * detail["unit_price"], 2)

    with_lines = filter_dated_invoices(invoices).withColumn("lines", _sales_lines())
    metrics = with_lines.select(
        "id",
        "total_amt",
        zeroifnull(array_size("lines")).alias("sales_lines"),
        money_total(col("lines.amount")).alias("line_total"),
        zeroifnull(array_size(F.filter("lines", is_mispriced))).alias(
            "mispriced_lines"
        ),
    )
    status = (
        when(col("total_amt").isNull(), "no_total")
        .when(col("sales_lines") == 0, "no_lines")
        .when(col("total_amt") != col("line_total"), "total_differs")
        .when(col("mispriced_lines") > 0, "mispriced")
        .otherwise("ok")
    )
    return metrics.withColumn("verdict", status)


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find invoices with the same customer, date, total and line items as an earlier invoice.

    Line items are compared by a SHA-256 hash of their JSON to avoid shuffling them.
    """
    key_columns = ["customer_id", "txn_date", "total_amt"]
    lines_json = to_json(struct("line_items"))
    hashed_invoices = materialize(
        filter_dated_invoices(invoices)
        .dropna(subset=key_columns)
        .select(
            "id",
            "created_at",
            *key_columns,
            unhex(sha2(lines_json, 256)).alias("lines"),
        )
    )
    duplicate_groups = (
        hashed_invoices.groupBy(*key_columns, "lines")
        .agg(
            F.min(struct("created_at", "id"))["id"].alias("original_id"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        join_skewed_to_aggregate(
            hashed_invoices, duplicate_groups, [*key_columns, "lines"]
        )
        .where(col("id") != col("original_id"))
        .select("id", "original_id", *key_columns, "copies")
    )


def _sales_per_customer(invoices: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and revenue by month, item and customer.

    ``invoices`` counts each invoice's first line, and ``with_item`` counts its first line per item.
    This makes invoice counts additive, so only customers require a distinct count.
    """
    items = transform(
        "lines.sales_item_line_detail.item_ref.value", lambda item: coalesce_text(item)
    )
    item_id = col("items")[col("position")]
    is_first_of_item = array_position("items", item_id) - 1 == col("position")
    return (
        filter_dated_invoices(invoices)
        .select(
            month_key("txn_date").alias("month"),
            "customer_id",
            _sales_lines().alias("lines"),
        )
        .withColumn("items", items)
        .select("*", posexplode("lines").alias("position", "line"))
        .groupBy("month", item_id.alias("item_id"), "customer_id")
        .agg(
            count("*").alias("lines"),
            count_if(col("position") == 0).alias("invoices"),
            count_if(is_first_of_item).alias("with_item"),
            F.sum("line.sales_item_line_detail.qty").alias("quantity"),
            F.sum("line.amount").alias("revenue"),
        )
    )


def revenue_by_item(invoices: DataFrame) -> DataFrame:
    """Aggregate revenue by month and item, with monthly subtotals and a grand total."""
    # A zero-count placeholder row ensures a grand total even when there are no sales.
    placeholder = invoices.sparkSession.range(1).select(lit(0).alias("lines"))
    totals = (
        union_by_name(_sales_per_customer(invoices), placeholder)
        .rollup("month", "item_id")
        .agg(
            (grouping("month") + grouping("item_id")).alias("rolled_up"),
            count_distinct("customer_id").alias("customer_count"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("lines", "invoices", "with_item", "quantity", "revenue")
            ),
        )
        .withColumn("level", lit(["item", "month", "all"])[col("rolled_up")])
    )
    is_item_level = col("level") == "item"
    return totals.where((col("lines") > 0) | (col("level") == "all")).select(
        "level",
        coalesce_text("month").alias("month"),
        coalesce_text("item_id").alias("item_id"),
        col("lines").alias("line_count"),
        when(is_item_level, col("with_item"))
        .otherwise(col("invoices"))
        .alias("invoice_count"),
        "customer_count",
        "quantity",
        col("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def customer_tree_revenue(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Roll up revenue to each root customer, meaning one whose parent is null or unknown."""
    hierarchy = find_roots(
        customers.select("id", col("parent_ref.value").alias("parent"))
    )
    sales = (
        filter_dated_invoices(invoices)
        .groupBy(col("customer_id").alias("id"))
        .agg(count("*").alias("invoices"), F.sum("total_amt").alias("revenue"))
    )
    root_revenue = when(col("depth") == 0, col("revenue"))
    return (
        hierarchy.join(sales, "id", "left")
        .groupBy(col("top").alias("customer_id"))
        .agg(
            count("*").alias("members"),
            F.max("depth").alias("max_depth"),
            sum_or_zero("invoices").alias("invoice_count"),
            sum_or_zero(root_revenue).cast(MONEY_SUM).alias("own_revenue"),
            sum_or_zero("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )
