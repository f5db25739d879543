"""Physical plans: broadcasts where promised, pushed filters, pruned columns, no Python rows."""

from __future__ import annotations

from quarry.plans import audit, retail, text, weather


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_joins_broadcast(spark, sf001):
    for job in (weather.storm_station_enrich, weather.readings_left_join_stations,
                weather.state_monthly_temperature):
        assert "Broadcast" in plan(job(spark, sf001)), job.__name__


def test_filter_pushed_and_columns_pruned(spark, sf001):
    df = retail.top_order_lines_by_subtotal(spark, sf001)
    text_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_item_subtotal)]" in text_plan
    assert "order_item_product_price" not in text_plan.split("ReadSchema:")[1].split("\n")[0]


def test_builtin_jobs_run_no_python(spark, sf001):
    for job in (text.word_count, text.top_word_per_file, weather.late_storm_arrivals,
                retail.product_revenue, retail.order_totals):
        p = plan(job(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_top_k_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(retail.top_order_lines_by_subtotal(spark, sf001))


def test_order_totals_shuffles_once(spark, sf001):
    p = plan(retail.order_totals(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1


def test_top_words_per_folder_limits_before_shuffle(spark, sf001):
    p = plan(text.top_words_per_folder(spark, sf001))
    assert "WindowGroupLimit" in p


def _partial_before_exchange(p: str) -> bool:
    # Plan strings list operators top-down: the partial aggregate sits below (after)
    # the first exchange, i.e. it runs before the shuffle.
    first_exchange = p.find("Exchange hashpartitioning")
    return first_exchange != -1 and "partial_" in p[first_exchange:]


def test_top_word_per_file_uses_no_window(spark, sf001):
    assert "Window" not in plan(text.top_word_per_file(spark, sf001))


def test_load_audit_reads_each_table_once(spark, sf001):
    assert plan(audit.table_load_audit(spark, sf001)).count("FileScan") == len(audit.TABLES)
