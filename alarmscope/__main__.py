"""Run one batch query over a folder of captured tables and write its result as Parquet.

    spark-submit -m alarmscope QUERY --tables DIR --out DIR
    python -m alarmscope --list

The output folder must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from alarmscope.plans import analytics, counting, delivery, incidents, landing, records, serving, topic_health

# Batch queries by name; each takes (spark, tables_dir).
BATCH_QUERIES = {
    "parse_alarms": records.typed_records,
    "alarm_counts": counting.alarm_counts,
    "node_alarm_counts": counting.node_alarm_counts,
    "hourly_alarm_counts_12h": counting.hourly_alarm_counts_12h,
    "hourly_alarm_counts": counting.hourly_alarm_counts,
    "count_changelog": counting.count_changelog,
    "recount_arrival_window": counting.recount_arrival_window,
    "payload_quality_report": records.payload_quality_report,
    "late_records": records.late_records,
    "duplicate_payloads": records.duplicate_payloads,
    "distinct_payload_alarm_counts": records.distinct_payload_alarm_counts,
    "arrival_volume": records.arrival_volume,
    "rejected_records": records.rejected_records,
    "latest_counts": serving.latest_counts,
    "padded_timeline": serving.padded_timeline,
    "sorted_histogram": serving.sorted_histogram,
    "series_export": serving.series_export,
    "counter_resets": serving.counter_resets,
    "merge_count_updates": serving.merge_count_updates,
    "envelope_scan": landing.envelope_scan,
    "envelope_validate": landing.envelope_validate,
    "duplicate_landing_files": landing.duplicate_landing_files,
    "topic_replay_export": landing.topic_replay_export,
    "ingest_landing_backfill": landing.ingest_landing_backfill,
    "landing_daily_summary": landing.landing_daily_summary,
    "landing_to_series": landing.landing_to_series,
    "affected_site_counts": incidents.affected_site_counts,
    "incident_report": incidents.incident_report,
    "node_downtime_report": incidents.node_downtime_report,
    "ingest_delivery_audit": delivery.ingest_delivery_audit,
    "hourly_counts_by_type": analytics.hourly_counts_by_type,
    "node_type_counts": analytics.node_type_counts,
    "daily_node_counts": analytics.daily_node_counts,
    "top_nodes_per_day": analytics.top_nodes_per_day,
    "dense_hourly_timeline": analytics.dense_hourly_timeline,
    "hourly_count_anomalies": analytics.hourly_count_anomalies,
    "alarm_type_activity": analytics.alarm_type_activity,
    "sliding_window_counts": analytics.sliding_window_counts,
    "silent_nodes": analytics.silent_nodes,
    "alarm_episodes": analytics.alarm_episodes,
    "type_co_occurrence": analytics.type_co_occurrence,
    "approx_distinct_nodes_per_type": analytics.approx_distinct_nodes_per_type,
    "heavy_hitter_nodes": analytics.heavy_hitter_nodes,
    "approx_lateness_quantiles": analytics.approx_lateness_quantiles,
    "incident_node_groups": analytics.incident_node_groups,
    "alarm_count_forecast": analytics.alarm_count_forecast,
    "node_alarm_profile_clusters": analytics.node_alarm_profile_clusters,
    "consumer_lag": topic_health.consumer_lag,
    "offset_gaps": topic_health.offset_gaps,
    "count_reconciliation": topic_health.count_reconciliation,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="alarmscope")
    parser.add_argument("query", nargs="?", choices=sorted(BATCH_QUERIES))
    parser.add_argument("--tables", help="folder holding the captured tables")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in sorted(BATCH_QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.tables and args.out):
        parser.error("a query needs --tables and --out")
    spark = SparkSession.builder.appName(f"alarmscope-{args.query}").getOrCreate()
    BATCH_QUERIES[args.query](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
