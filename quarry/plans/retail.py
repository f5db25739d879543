"""Retail jobs over ``order_items``: order lines exported from a shop.

About 1 % of lines are re-delivered copies (same id, same values); jobs that
count lines once say so and deduplicate on ``order_item_id`` first. Product 1004
is a best-seller on about a tenth of the lines, so per-product work relies on
partial aggregation rather than on partitioning by product.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.aggregates import (
    avg_filtered_ranked,
    count_by_key,
    count_by_value,
    exact_sum_double,
    sum_by_key,
)
from quarry.operators.cleaning import dedup_by_key, filter_modulo, flatten_nested, price_with_tax
from quarry.operators.custom import combine_by_key, exact_mean_combiner, map_rows
from quarry.operators.profile import partition_profile
from quarry.operators.ranking import limit_top_k, top_k_ranked
from quarry.operators.sketches import approx_quantiles
from quarry.plans.common import output_path, unique_table
from quarry.session import load
from quarry.sources.catalog import table_save_overwrite, view_global_temp, view_temp_sql
from quarry.sources.files import read_csv_exact, scan_delimited_typed, scan_json
from quarry.sources.sinks import sink_csv, sink_text, tuple_text

ID = "order_item_id"
ORDER = "order_item_order_id"
PRODUCT = "order_item_product_id"
QTY = "order_item_quantity"
SUBTOTAL = "order_item_subtotal"
PRICE = "order_item_product_price"

# Column order and types of an order-line export.
ORDER_LINE_SCHEMA = (f"{ID} bigint, {ORDER} bigint, {PRODUCT} bigint, {QTY} int, "
                     f"{SUBTOTAL} double, {PRICE} double")


def order_items(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "order_items")


# --- deduplication -------------------------------------------------------------------

def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per order line id (copies of a line are identical)."""
    return dedup_by_key(lines, [ID])


def dedup_order_items(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Remove re-delivered copies and store the distinct lines as a table, read back by name."""
    table = table or unique_table("order_items_dedup")
    deduped = distinct_lines(order_items(spark, root)).select(
        ID, ORDER, PRODUCT, QTY, SUBTOTAL, PRICE)
    return table_save_overwrite(deduped, table)


DEDUP_ORDER_ITEMS_SQL = f"""
SELECT DISTINCT {ID}, {ORDER}, {PRODUCT}, {QTY}, {SUBTOTAL}, {PRICE} FROM order_items
"""


# --- per-product and per-quantity aggregates -------------------------------------------

def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines and exact subtotal per product, over every line including copies."""
    return (order_items(spark, root).groupBy(F.col(PRODUCT).alias("product_id"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 exact_sum_double(SUBTOTAL).alias("total_subtotal")))


PRODUCT_REVENUE_SQL = f"""
SELECT {PRODUCT} AS product_id, COUNT(*) AS n_lines,
       CAST(SUM(CAST({SUBTOTAL} AS DECIMAL(18,2))) AS DOUBLE) AS total_subtotal
FROM order_items GROUP BY 1
"""


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest revenue over distinct lines, ranked 1..k."""
    revenue = (distinct_lines(order_items(spark, root))
               .groupBy(F.col(PRODUCT).alias("product_id"))
               .agg(exact_sum_double(SUBTOTAL).alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    ranked = top_k_ranked(revenue, k, [F.desc("revenue"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT {PRODUCT} AS product_id,
             CAST(SUM(CAST({SUBTOTAL} AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM d GROUP BY 1 HAVING COUNT({SUBTOTAL}) > 0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue
FROM r ORDER BY revenue DESC, product_id LIMIT 10
"""


def quantity_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each quantity occurs (NULL is a value of its own)."""
    return count_by_key(order_items(spark, root), [QTY])


QUANTITY_FREQUENCY_SQL = f"""
SELECT {QTY}, COUNT(*) AS n FROM order_items GROUP BY 1
"""


def units_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product, counting re-delivered lines once; NULL where no line states a quantity."""
    lines = dedup_by_key(order_items(spark, root).select(ID, PRODUCT, QTY), [ID])
    return sum_by_key(lines, [PRODUCT], QTY, "units")


UNITS_BY_PRODUCT_SQL = f"""
SELECT {PRODUCT}, CAST(SUM({QTY}) AS BIGINT) AS units
FROM (SELECT DISTINCT {ID}, {PRODUCT}, {QTY} FROM order_items) GROUP BY 1
"""


def quantity_price_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each distinct (quantity, price) pair occurs: the frequency of whole rows."""
    return count_by_value(order_items(spark, root).select(QTY, PRICE))


QUANTITY_PRICE_FREQUENCY_SQL = f"""
SELECT {QTY}, {PRICE}, COUNT(*) AS n FROM order_items GROUP BY 1, 2
"""


def quantity_mean_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Mean quantity per product through the user-defined mergeable mean."""
    lines = order_items(spark, root)
    result = combine_by_key(lines, [PRODUCT], [QTY], exact_mean_combiner())
    return result.select(F.col(PRODUCT).alias("product_id"), "n",
                         F.col("mean").alias("mean_quantity"))


QUANTITY_MEAN_BY_PRODUCT_SQL = f"""
SELECT {PRODUCT} AS product_id, COUNT({QTY}) AS n, AVG({QTY}) AS mean_quantity
FROM order_items GROUP BY 1
"""


def order_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of price (rank error far below 1 %)."""
    return approx_quantiles(order_items(spark, root), PRICE, [0.25, 0.5, 0.75, 0.99],
                            ["p25", "p50", "p75", "p99"])


# --- per-order ---------------------------------------------------------------------------

def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines, units and exact subtotal per order.

    Lines are shuffled once, on the order id: copies of a line share its order, so
    both the deduplication and the per-order totals then run without another
    shuffle. Orders have a handful of lines, so the order id spreads evenly.
    """
    lines = order_items(spark, root).select(ORDER, ID, QTY, SUBTOTAL).repartition(ORDER)
    distinct = lines.dropDuplicates([ORDER, ID])
    return (distinct.groupBy(F.col(ORDER).alias("order_id"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(QTY).cast("bigint").alias("units"),
                 exact_sum_double(SUBTOTAL).alias("total_subtotal")))


ORDER_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_items)
SELECT {ORDER} AS order_id, COUNT(*) AS n_lines, CAST(SUM({QTY}) AS BIGINT) AS units,
       CAST(SUM(CAST({SUBTOTAL} AS DECIMAL(18,2))) AS DOUBLE) AS total_subtotal
FROM d GROUP BY 1
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of products found in one order: how many orders hold both, and the lift over chance.

    Repeated lines and quantities make no difference: an order holds a product or it doesn't.
    """
    baskets = order_items(spark, root).select(F.col(ORDER).alias("order_id"), F.col(PRODUCT).alias("product")).distinct()
    n_orders = baskets.select("order_id").distinct().count()
    sizes = count_by_key(baskets, ["product"], "size")
    pairs = (baskets.withColumnRenamed("product", "product_a")
             .join(baskets.withColumnRenamed("product", "product_b"), "order_id")
             .where("product_a < product_b"))
    counted = count_by_key(pairs, ["product_a", "product_b"], "n_orders")
    lift = (F.col("n_orders") * F.lit(n_orders)).cast("double") / (F.col("size_a") * F.col("size_b"))
    return (counted.join(sizes.toDF("product_a", "size_a"), "product_a")
            .join(sizes.toDF("product_b", "size_b"), "product_b")
            .select("product_a", "product_b", "n_orders", lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT {ORDER} AS o, {PRODUCT} AS p FROM order_items),
s AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
c AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS n_orders
      FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, n_orders,
       CAST(n_orders * (SELECT COUNT(DISTINCT o) FROM b) AS DOUBLE) / (sa.n * sb.n) AS lift
FROM c JOIN s sa ON sa.p = product_a JOIN s sb ON sb.p = product_b
"""


def order_unit_labels(spark: SparkSession, root: str,
                      labels: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """One shipping label per ordered unit, such as ``12-1004 2/3``.

    ``labels`` turns a frame of distinct order lines into none, one or many rows each, with
    columns ``order_item_id``, ``unit_no`` and ``label``. By default a line of quantity q gives
    q labels, and a line without a positive quantity gives none.
    """

    def one_per_unit(lines: pd.DataFrame) -> pd.DataFrame:
        ordered = lines[lines[QTY] >= 1].astype({QTY: "int64"})
        units = ordered.loc[ordered.index.repeat(ordered[QTY])]
        unit_no = units.groupby(level=0).cumcount() + 1
        text = [f"{order}-{product} {k}/{n}" for order, product, k, n in
                zip(units[ORDER], units[PRODUCT], unit_no, units[QTY], strict=True)]
        return pd.DataFrame({ID: units[ID].to_numpy(), "unit_no": unit_no.to_numpy(), "label": text})

    lines = distinct_lines(order_items(spark, root).select(ID, ORDER, PRODUCT, QTY))
    return map_rows(lines, labels or one_per_unit, f"{ID} bigint, unit_no int, label string")


ORDER_UNIT_LABELS_SQL = f"""
WITH d AS (SELECT DISTINCT {ID} AS id, {ORDER} AS o, {PRODUCT} AS p, {QTY} AS q FROM order_items WHERE {QTY} >= 1),
u AS (SELECT *, unnest(range(1, q + 1)) AS k FROM d)
SELECT id AS {ID}, CAST(k AS INTEGER) AS unit_no, o || '-' || p || ' ' || k || '/' || q AS label FROM u
"""


# --- filters and rankings ----------------------------------------------------------------

def even_order_lines(spark: SparkSession, root: str, divisor: int = 2, remainder: int = 0) -> DataFrame:
    """Lines whose order id leaves ``remainder`` modulo ``divisor`` (even orders by default)."""
    return filter_modulo(order_items(spark, root), ORDER, divisor, remainder).select(ID, ORDER, PRODUCT)


EVEN_ORDER_LINES_SQL = f"""
SELECT {ID}, {ORDER}, {PRODUCT} FROM order_items WHERE {ORDER} % 2 = 0
"""


def top_order_lines_by_subtotal(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` lines with the largest subtotal, ties by smaller id; copies are separate rows."""
    lines = order_items(spark, root).where(F.col(SUBTOTAL).isNotNull())
    return limit_top_k(lines, k, [F.desc(SUBTOTAL), F.asc(ID)]).select(ID, SUBTOTAL, PRODUCT)


TOP_ORDER_LINES_BY_SUBTOTAL_SQL = f"""
SELECT {ID}, {SUBTOTAL}, {PRODUCT} FROM order_items WHERE {SUBTOTAL} IS NOT NULL
ORDER BY {SUBTOTAL} DESC, {ID} LIMIT 10
"""


def price_by_quantity(lines: DataFrame, below: float = 200.0) -> DataFrame:
    """Mean price per quantity among lines priced under ``below``, ranked by that mean.

    Ordered by the mean descending, then quantity ascending with NULL last.
    """
    ranked = avg_filtered_ranked(lines, QTY, PRICE, below, key_name="quantity", avg_name="avg_price")
    return ranked.select(F.col("quantity").cast("int").alias("quantity"), "avg_price")


def order_price_by_quantity_from_json(spark: SparkSession, json_path: str, out_path: str,
                                      below: float = 200.0) -> DataFrame:
    """Read order lines as JSON lines (schema inferred), rank mean price per quantity,
    and write the ranking as exactly one headerless CSV file in rank order.

    Returns the ranking read back from that file.
    """
    lines = scan_json(spark, json_path)
    ranked = price_by_quantity(lines, below)
    # One file: the ranking has one row per distinct quantity, a small result.
    sink_csv(ranked, out_path, header=False, single_file=True,
             order_by=[F.desc("avg_price"), F.asc_nulls_last("quantity")])
    return read_csv_exact(spark, out_path, "quantity int, avg_price double")


def lines_priced_below_from_csv(spark: SparkSession, csv_path: str, below: float = 50.0) -> DataFrame:
    """Read headerless order-line CSV with the fixed typed schema and list cheap lines.

    A field that is not a number fails the job, whichever field and line it is in; an
    empty field is NULL. The fields are read as text and checked in the filter itself,
    because Spark never parses typed columns that a query does not use.
    """
    fields = StructType.fromDDL(ORDER_LINE_SCHEMA).fields
    lines = scan_delimited_typed(spark, csv_path, ", ".join(f"{f.name} string" for f in fields))
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    bad = reduce(Column.__or__, [F.col(name).isNotNull() & value.isNull() for name, value in typed.items()])
    cheap = F.when(bad, F.raise_error(F.lit("a field of an order line is not a number")).cast("boolean")).otherwise(
        typed[PRICE] < F.lit(below))
    return lines.where(cheap).select(*(typed[name].alias(name) for name in (ID, QTY, SUBTOTAL)))


def flatten_order_lines(nested: DataFrame, items: str = "items") -> DataFrame:
    """Orders nested as (order id, list of line structs) back to one row per line."""
    flat = flatten_nested(nested, [ORDER], items)
    return flat.select(ID, ORDER, PRODUCT, QTY, SUBTOTAL, PRICE)


# --- validation, tax and views -----------------------------------------------------------

def validate_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each line with its expected subtotal and a status: 'ok', 'mismatch' or 'missing'.

    The expected subtotal is quantity times price, computed in decimal and rounded
    half up to whole cents.
    """
    product = F.col(QTY).cast("decimal(12,0)") * F.col(PRICE).cast("decimal(24,10)")
    expected = F.round(product, 2).cast("double")
    status = (F.when(F.col(QTY).isNull() | F.col(PRICE).isNull() | F.col(SUBTOTAL).isNull(),
                     F.lit("missing"))
              .when(F.col(SUBTOTAL) == expected, F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return lines.select(ID, *(keep or []), expected.alias("expected_subtotal"), SUBTOTAL,
                        status.alias("status"))


def order_line_gaps_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product: distinct lines, and how many lack a quantity, a price or a subtotal,
    or carry a subtotal other than quantity times price -- where exports go wrong."""
    checked = validate_lines(distinct_lines(order_items(spark, root)).select(
        ID, PRODUCT, QTY, SUBTOTAL, PRICE).withColumnRenamed(PRODUCT, "product_id"),
        keep=["product_id", QTY, PRICE])
    return (checked.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col(QTY).isNull()).alias("missing_quantity"),
                 F.count_if(F.col(PRICE).isNull()).alias("missing_price"),
                 F.count_if(F.col(SUBTOTAL).isNull()).alias("missing_subtotal"),
                 F.count_if(F.col("status") == "mismatch").alias("mismatched")))


ORDER_LINE_GAPS_BY_PRODUCT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_items)
SELECT {PRODUCT} AS product_id, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE {QTY} IS NULL) AS missing_quantity,
       COUNT(*) FILTER (WHERE {PRICE} IS NULL) AS missing_price,
       COUNT(*) FILTER (WHERE {SUBTOTAL} IS NULL) AS missing_subtotal,
       COUNT(*) FILTER (WHERE {QTY} IS NOT NULL AND {PRICE} IS NOT NULL AND {SUBTOTAL} IS NOT NULL
                        AND {SUBTOTAL} <> CAST(ROUND(CAST({QTY} AS DECIMAL(12,0))
                                                     * CAST({PRICE} AS DECIMAL(24,10)), 2) AS DOUBLE))
           AS mismatched
FROM d GROUP BY 1
"""


def order_items_validation(spark: SparkSession, root: str, clean_table: str | None = None,
                           quarantine_table: str | None = None) -> DataFrame:
    """Validate every line; 'ok' lines go to a clean table, the rest to a quarantine table.

    Each write scans the source and keeps its own lines, which is cheaper than storing
    all of them in between. The result is both tables read back by name.
    """
    clean_table = clean_table or unique_table("order_items_clean")
    quarantine_table = quarantine_table or unique_table("order_items_quarantine")
    checked = validate_lines(order_items(spark, root))
    clean = table_save_overwrite(checked.where(F.col("status") == "ok"), clean_table)
    held = table_save_overwrite(checked.where(F.col("status") != "ok"), quarantine_table)
    return clean.unionByName(held)


ORDER_ITEMS_VALIDATION_SQL = f"""
SELECT {ID},
       CAST(ROUND(CAST({QTY} AS DECIMAL(12,0)) * CAST({PRICE} AS DECIMAL(24,10)), 2) AS DOUBLE)
           AS expected_subtotal,
       {SUBTOTAL},
       CASE WHEN {QTY} IS NULL OR {PRICE} IS NULL OR {SUBTOTAL} IS NULL THEN 'missing'
            WHEN {SUBTOTAL} = CAST(ROUND(CAST({QTY} AS DECIMAL(12,0))
                                         * CAST({PRICE} AS DECIMAL(24,10)), 2) AS DOUBLE)
            THEN 'ok' ELSE 'mismatch' END AS status
FROM order_items
"""


def lines_with_tax(lines: DataFrame, percent: float = 13.0) -> DataFrame:
    return price_with_tax(lines.select(ID, PRICE), PRICE, percent).select(ID, PRICE, "total")


def price_with_tax_job(spark: SparkSession, root: str, percent: float = 13.0,
                       out_path: str | None = None) -> DataFrame:
    """Tax-inclusive totals, also written as one ``(id,price,total)`` text line per row."""
    out_path = out_path or output_path(spark, "price_with_tax")
    taxed = lines_with_tax(order_items(spark, root), percent)
    sink_text(taxed, out_path, line=tuple_text(ID, PRICE, "total"))
    return taxed


PRICE_WITH_TAX_SQL = f"""
SELECT {ID}, {PRICE}, {PRICE} + {PRICE} / 100.0 * 13.0 AS total FROM order_items
"""


def subtotal_view_filter(spark: SparkSession, root: str, below: float = 50.0,
                         view: str | None = None) -> DataFrame:
    """Publish cheap lines as an application-wide view and read them from another session.

    Id and subtotal are registered as a session view; the filtered rows become a
    global temporary view, which a second session of the same application reads.
    """
    view = view or unique_table("cheap_lines")
    session_view = unique_table("line_subtotals")
    cheap = view_temp_sql(
        spark, {session_view: order_items(spark, root).select(ID, SUBTOTAL)},
        f"SELECT {ID}, {SUBTOTAL} FROM {session_view} WHERE {SUBTOTAL} < {float(below)}")
    qualified = view_global_temp(cheap, view)
    return spark.newSession().table(qualified)


SUBTOTAL_VIEW_FILTER_SQL = f"""
SELECT {ID}, {SUBTOTAL} FROM order_items WHERE {SUBTOTAL} < 50
"""


def order_items_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and id range per physical partition of the order lines: a skew check."""
    return partition_profile(order_items(spark, root), ID)
