"""Command line: list the named jobs, or run one and write its result as Parquet.

    python -m quarry list
    spark-submit quarry/__main__.py run word_count /data/tables /out/word_count
    python -m quarry stream word_count /landing/text /out/word_counts /ckpt/word_counts

A job reads its tables from the folder given (one ``<table>.parquet`` per table).
Without an output folder the result's row count is printed instead.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import audit, customers, feedback, gauges, kv, retail, staff, text, topics, weather
from quarry.session import build_session
from quarry.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "broken_references": audit.broken_references,
    "cogroup_staff_pay": staff.cogroup_staff_pay,
    "customer_retention": customers.customer_retention,
    "daily_station_extremes": weather.daily_station_extremes,
    "dedup_order_items": retail.dedup_order_items,
    "dedup_storm_readings": weather.dedup_storm_readings,
    "department_rosters": staff.department_rosters,
    "direct_reports": staff.direct_reports,
    "distinct_words_estimate": text.distinct_words_estimate,
    "even_order_lines": retail.even_order_lines,
    "exchange_daily_series": gauges.exchange_daily_series,
    "exchange_monthly_average": gauges.exchange_monthly_average,
    "exchange_rates_permissive_scan": gauges.exchange_rates_permissive_scan,
    "feedback_date_routing": feedback.feedback_date_routing,
    "feedback_rating_by_month": feedback.feedback_rating_by_month,
    "feedback_records": feedback.feedback_records,
    "gauge_agreement": gauges.gauge_agreement,
    "gauge_epoch_years": gauges.gauge_epoch_years,
    "gauge_yearly_means": gauges.gauge_yearly_means,
    "keyword_in_context": text.keyword_in_context,
    "keyword_line_counts": text.keyword_line_counts,
    "keyword_lines": text.keyword_lines,
    "keyword_tokens": text.keyword_tokens,
    "kv_generated_join": kv.kv_generated_join,
    "kv_save_columnar_tables": kv.kv_save_columnar_tables,
    "kv_small_keys_formatted": kv.kv_small_keys_formatted,
    "kv_value_labels": kv.kv_value_labels,
    "late_storm_arrivals": weather.late_storm_arrivals,
    "manager_chain_depth": staff.manager_chain_depth,
    "names_by_salary_folders": staff.names_by_salary_folders,
    "names_sorted_single_file": staff.names_sorted_single_file,
    "order_items_validation": retail.order_items_validation,
    "order_line_gaps_by_product": retail.order_line_gaps_by_product,
    "order_price_quantiles": retail.order_price_quantiles,
    "order_totals": retail.order_totals,
    "order_unit_labels": retail.order_unit_labels,
    "partition_profile": retail.order_items_partition_profile,
    "people_across_sources": staff.people_across_sources,
    "people_misspelt_names": staff.people_misspelt_names,
    "price_with_tax": retail.price_with_tax_job,
    "product_revenue": retail.product_revenue,
    "products_bought_together": retail.products_bought_together,
    "quantity_frequency": retail.quantity_frequency,
    "quantity_mean_by_product": retail.quantity_mean_by_product,
    "quantity_price_frequency": retail.quantity_price_frequency,
    "ranked_word_count": text.ranked_word_count,
    "readings_left_join_stations": weather.readings_left_join_stations,
    "readings_nearest_station": weather.readings_nearest_station,
    "salaries_right_join_employees": staff.salaries_right_join_employees,
    "salary_mean_udaf": staff.salary_mean_udaf,
    "skilled_strangers": staff.skilled_strangers,
    "skills_name_join": staff.skills_name_join,
    "sparse_fields_fill_zero": topics.sparse_fields_fill_zero,
    "staff_cost_rollup": staff.staff_cost_rollup,
    "staff_full_outer_join": staff.staff_full_outer_join,
    "staff_threeway_join": staff.staff_threeway_join,
    "state_monthly_temperature": weather.state_monthly_temperature,
    "station_direction_sets": weather.station_direction_sets,
    "station_hot_spells": weather.station_hot_spells,
    "station_names_fold_by_length": weather.station_names_fold_by_length,
    "station_temperature_median_approx": weather.station_temperature_median_approx,
    "station_temperature_stats": weather.station_temperature_stats,
    "stations_active_both_years": weather.stations_active_both_years,
    "stations_by_parity": weather.stations_by_parity,
    "stations_json_export": weather.stations_json_export,
    "storm_station_enrich": weather.storm_station_enrich,
    "subtotal_view_filter": retail.subtotal_view_filter,
    "table_load_audit": audit.table_load_audit,
    "team_payroll_rollup": staff.team_payroll_rollup,
    "technology_name_lists": staff.technology_name_lists,
    "text_search_index": text.text_search_index,
    "text_size_totals": text.text_size_totals,
    "top_order_lines_by_subtotal": retail.top_order_lines_by_subtotal,
    "top_products_by_revenue": retail.top_products_by_revenue,
    "top_word_per_file": text.top_word_per_file,
    "top_words_per_folder": text.top_words_per_folder,
    "topic_hits_by_topic": topics.topic_hits_by_topic,
    "topic_hits_per_file": topics.topic_hits_per_file,
    "topic_maps_excluding_self": topics.topic_maps_excluding_self,
    "units_by_product": retail.units_by_product,
    "user_sessions": customers.user_sessions,
    "user_topic_sets": topics.user_topic_sets,
    "word_count": text.word_count,
    "word_count_blocklist": text.word_count_blocklist,
    "word_file_frequency": text.word_file_frequency,
}


StreamJob = Callable[[SparkSession, str, str, str, int | None], DataFrame]

STREAMS: dict[str, StreamJob] = {
    "word_count": lambda spark, src, out, ckpt, n: streams.word_count_stream(
        spark, src, out, ckpt, max_files_per_trigger=n),
    "station_temperature": lambda spark, src, out, ckpt, n: streams.station_temperature_stream(
        spark, src, weather.STORM_SCHEMA, out, ckpt, max_files_per_trigger=n),
    "station_extremes": lambda spark, src, out, ckpt, n: streams.station_extremes_stream(
        spark, src, weather.STORM_SCHEMA, out, ckpt, max_files_per_trigger=n),
    "storm_ingest": lambda spark, src, out, ckpt, n: streams.storm_ingest_stream(
        spark, src, weather.STORM_SCHEMA, out, ckpt, max_files_per_trigger=n),
    "delivery_ingest": lambda spark, src, out, ckpt, n: streams.delivery_ingest_stream(
        spark, src, weather.DELIVERY_SCHEMA, out, ckpt, max_files_per_trigger=n),
    "topic_ingest": lambda spark, src, out, ckpt, n: streams.topic_ingest_stream(
        spark, src, out, ckpt, max_files_per_trigger=n),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    run.add_argument("--mode", default="errorifexists", help="write mode for the output")
    stream = sub.add_parser("stream", help="process the files that have arrived, then stop")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("source", help="folder the files arrive in")
    stream.add_argument("output", help="folder of the published result or appended rows")
    stream.add_argument("checkpoint", help="checkpoint folder; reuse it to continue")
    stream.add_argument("--files-per-batch", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = build_session(f"quarry-{args.job}")
    if args.command == "stream":
        result = STREAMS[args.job](spark, args.source, args.output, args.checkpoint,
                                   args.files_per_batch)
        print(result.count())
        return 0
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
