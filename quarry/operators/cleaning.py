"""Record cleaning and reshaping: headers, blanks, dates, duplicates, maps, nesting.

All of it is Column expressions over whole tables: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import date_shape_flag
from quarry.functions.text import fields as split_fields_expr
from quarry.functions.text import trim_control


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for inputs where rows with equal keys are copies.

    Deduplication aggregates partially before the shuffle, so a row delivered many
    times is shuffled at most once per task.
    """
    return df.dropDuplicates(keys)


def filter_modulo(df: DataFrame, col: str, divisor: int, remainder: int) -> DataFrame:
    """Rows whose ``col`` leaves ``remainder`` when divided by ``divisor`` (e.g. even ids)."""
    return df.where(F.pmod(F.col(col), F.lit(divisor)) == F.lit(remainder))


def filter_threshold_or_year(df: DataFrame, col: str, max_value: float, year: Column,
                             excluded_year: int) -> DataFrame:
    """Keep rows with ``col <= max_value`` OR a known year other than ``excluded_year``."""
    keep = (F.col(col) <= F.lit(max_value)) | (year.isNotNull() & (year != F.lit(excluded_year)))
    return df.where(keep)


def drop_header_rows(df: DataFrame, first_field: Column, header_first_field: Column) -> DataFrame:
    """Drop every row whose first field equals the header's first field, not only row 1."""
    return df.where(~first_field.eqNullSafe(header_first_field))


def fill_blank_fields(fields_col: Column, default: str = "0") -> Column:
    """Replace each field that is exactly empty with ``default`` (spaces are not empty)."""
    return F.transform(fields_col, lambda x: F.when(x == F.lit(""), F.lit(default)).otherwise(x))


def split_fields(df: DataFrame, col: str, sep: str, names: list[str], trim: bool = True,
                 keep: list[str] | None = None) -> DataFrame:
    """Positional fields of a delimited column as named columns (missing fields are NULL)."""
    # The split is its own projection, so it runs once per row, not once per name.
    parts = df.select(*(keep or []), split_fields_expr(F.col(col), sep, trim=trim).alias("__parts"))
    return parts.select(*(keep or []),
                        *[F.get(F.col("__parts"), i).alias(n) for i, n in enumerate(names)])


def cast_fields(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Cast text columns to the types of ``schema``; lenient casts give NULL, strict ones fail."""
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if strict else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def route_by_date_format(df: DataFrame, date_text: Column, flag: str = "is_valid") -> DataFrame:
    """Flag each row by whether ``date_text`` (trimmed of control characters) has an accepted shape.

    NULL dates are invalid. Use with a partitioned write on the flag to send the
    two sides to separate outputs in one pass.
    """
    return df.withColumn(flag, date_shape_flag(trim_control(date_text)))


def format_values(template: str, *cols: Column | str) -> Column:
    """A label built from ``template`` (printf style) and the given columns."""
    return F.format_string(template, *[_c(c) for c in cols])


def wrap_value(col: Column | str, marker: str = "x") -> Column:
    """The value between two markers, e.g. ``'x' + value + 'x'``; NULL stays NULL."""
    return F.concat(F.lit(marker), _c(col), F.lit(marker))


def price_with_tax(df: DataFrame, price: str, percent: float, name: str = "total") -> DataFrame:
    """Add ``price + price / 100 * percent`` in double arithmetic, in that order, unrounded."""
    p = F.col(price).cast("double")
    return df.withColumn(name, p + p / F.lit(100.0) * F.lit(float(percent)))


def rows_to_maps(names: Column, values: Column) -> Column:
    """Zip field names with values into a map, cut to the shorter list.

    When a name repeats, the later position wins, so the map never holds a
    duplicate key.
    """
    n = F.least(F.size(names), F.size(values))
    pairs = F.arrays_zip(F.slice(names, 1, n).alias("k"), F.slice(values, 1, n).alias("v"))
    # Keep an entry only when no later entry has the same name.
    last_wins = F.filter(
        pairs,
        lambda p, i: ~F.exists(F.slice(F.slice(names, 1, n), i + 2, n),
                               lambda later: later == p["k"]))
    return F.map_from_entries(last_wins)


def record_value(names: Column, values: Column, key: str) -> Column:
    """The value that ``rows_to_maps(names, values)`` holds for ``key``, without the map.

    Same rules: lists cut to the shorter one, the last position of a repeated name
    wins, NULL when the name is absent. Cheap enough to use in filters, which
    Catalyst may copy into a join.
    """
    k = F.least(F.size(names), F.size(values))
    from_end = F.array_position(F.reverse(F.slice(names, 1, k)), F.lit(key))
    return F.when(from_end > 0, F.get(values, (k - from_end).cast("int")))


def filter_map_value(df: DataFrame, map_col: str, key: str, excluded: str) -> DataFrame:
    """Drop rows whose map has ``key`` mapped to exactly ``excluded``; rows without the key stay."""
    value = F.try_element_at(F.col(map_col), F.lit(key))
    return df.where(~value.eqNullSafe(F.lit(excluded)))


def nest_by_key(df: DataFrame, key: str, item_cols: list[str], name: str = "items") -> DataFrame:
    """One row per key holding its rows' ``item_cols`` as a list of structs."""
    return df.groupBy(key).agg(F.collect_list(F.struct(*item_cols)).alias(name))


def flatten_nested(df: DataFrame, key_cols: list[str], items: str) -> DataFrame:
    """One row per list element, the key columns beside the element's fields.

    ``inline`` produces no row for an empty or NULL list.
    """
    return df.select(*key_cols, F.inline(F.col(items)))
