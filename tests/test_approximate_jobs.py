"""Jobs without an exact answer, checked against brute force over the sf0.01 tables."""

from __future__ import annotations

from quarry.plans import retail, text, weather


def _within_rank(values: list, got, q: float, tolerance: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for v in values if v < got)
    at_or_below = sum(1 for v in values if v <= got)
    return got in set(values) and below - tolerance * n <= q * n <= at_or_below + tolerance * n


def test_order_price_quantiles(spark, sf001, duck):
    r = retail.order_price_quantiles(spark, sf001).collect()[0]
    prices = [v for (v,) in duck.execute(
        "SELECT order_item_product_price FROM order_items "
        "WHERE order_item_product_price IS NOT NULL").fetchall()]
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        assert _within_rank(prices, r[name], q), name
    assert r["p25"] <= r["p50"] <= r["p75"] <= r["p99"]


def test_station_temperature_median_approx(spark, sf001, duck):
    got = {r["station_id"]: (r["n"], r["median_temperature"]) for r in
           weather.station_temperature_median_approx(spark, sf001).collect()}
    rows = duck.execute("SELECT station_id, list(temperature) FROM storm_readings "
                        "WHERE temperature IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for station, temps in rows:
        n, median = got[station]
        assert n == len(temps) and _within_rank(temps, median, 0.5)


def test_distinct_words_estimate(spark, sf001, duck):
    got = {r["folder"]: r["approx_distinct_words"] for r in
           text.distinct_words_estimate(spark, sf001).collect()}
    exact = dict(duck.execute(
        "SELECT split_part(file_name, '/', 1), COUNT(DISTINCT w) FROM ("
        "  SELECT file_name, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS w"
        "  FROM text_lines) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for folder, count in exact.items():
        assert abs(got[folder] - count) <= 0.05 * count


def test_partition_profile_accounts_for_every_row(spark, sf001, duck):
    rows = retail.order_items_partition_profile(spark, sf001).collect()
    total, lo, hi = duck.execute("SELECT COUNT(*), MIN(order_item_id), MAX(order_item_id) "
                                 "FROM order_items").fetchall()[0]
    assert sum(r["rows"] for r in rows) == total
    assert min(r["min_key"] for r in rows) == lo and max(r["max_key"] for r in rows) == hi
    assert all(r["min_key"] <= r["max_key"] for r in rows)
    assert len({r["partition"] for r in rows}) == len(rows)
