"""Check that the code paths for large tables and skewed keys preserve results and produce the expected query plans."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally import balance
from airtally.operators.arrivals import (
    deduplicate_by_first_arrival,
    repartition_by_time_range,
    mark_deduplicated,
)
from airtally.operators.summaries import compute_diurnal_profile
from airtally.plans import layouts, maintain
from airtally.plans.load import replace_readings
from airtally.scratch import checkpoint
from airtally.session import jointly_overridden
from airtally.sources import tables
from airtally.sources.datasets import load
from tests.builders import (
    at,
    list_table_files,
    hourly,
    reading,
    collect_rows,
    staged,
    collect_values,
)
from tests.comparing import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    assert_query_matches,
    assert_same_table,
    run_concurrently,
)


def assert_queries_match(spark, data_dir, *query_names):
    for future in run_concurrently(
        assert_query_matches, [(spark, name, data_dir) for name in query_names]
    ).values():
        future.result()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        result_df = QUERIES[name](spark, sample_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_queries_match_with_broadcast_joins_disabled(
    spark, awkward_dir, nothing_is_small
):
    query_names = [
        "readings_for_sensors",
        "regional_coverage_report",
        "csv_load_audit",
        "fine_to_coarse_ratio",
    ]
    query_names += [
        "nearest_sites",
        "refresh_daily_summary",
        "pull_and_push_latest",
        "tracked_backlog_load",
    ]
    query_names += [
        "colocated_site_groups",
        "build_site_hour_table",
        "stream_region_alerts",
    ]
    with jointly_overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_queries_match(spark, awkward_dir, *query_names)


@pytest.mark.parametrize(
    ("name", "rows_per_task"), [("forecast_hourly", 20), ("spike_outliers", 200)]
)
def test_queries_match_when_groups_exceed_rows_per_task(
    spark, awkward_dir, monkeypatch, capsys, name, rows_per_task
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", rows_per_task)
    result_df = QUERIES[name](spark, awkward_dir)
    result_df.explain()
    assert "Union" in capsys.readouterr().out
    assert_matches_sql(result_df, awkward_dir, REFERENCE_SQL[name])


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    members_df = spark.range(600).select(
        F.col("id").alias("member"), (F.col("id") >= 590).alias("key")
    )
    probes_df = spark.range(4).select(
        F.col("id").alias("probe"), (F.col("id") >= 3).alias("key")
    )
    joined_df = balance.salted_join(probes_df, members_df, ["key"], "member", share=20)
    rows = collect_rows(
        joined_df.withColumn("task", F.spark_partition_id()), "probe", "member", "task"
    )
    assert [row[:2] for row in rows] == collect_rows(
        probes_df.join(members_df, "key"), "probe", "member"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


def test_join_totals_salted_distributes_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(3000).select(
        "id", F.greatest(F.col("id") - 2000, F.lit(0)).cast("string").alias("key")
    )
    totals_df = checkpoint(skewed_df.groupBy("key").count().where("key != '7'"))
    joined_df = balance.join_totals_salted(
        skewed_df, totals_df, "key", "count", ["id"]
    ).withColumn("task", F.spark_partition_id())
    rows = collect_rows(joined_df, "id", "key", "count", "task")
    assert [row[:-1] for row in rows] == collect_rows(
        skewed_df.join(totals_df, "key"), "id", "key", "count"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 4
    )
    assert balance.join_totals_salted(
        skewed_df, totals_df.limit(0), "key", "count", ["id"]
    ).isEmpty()


@pytest.mark.parametrize("outer", [False, True])
def test_lookup_join_on_large_table_distributes_hot_key(
    spark, nothing_is_small, monkeypatch, outer
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 20)
    skewed_df = spark.range(600).select(
        "id", F.greatest(F.col("id") - 590, F.lit(0)).alias("key")
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    rows = collect_rows(
        balance.lookup_join(skewed_df, lookup_df, ["key"], "id", outer).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:-1] for row in rows] == collect_rows(
        skewed_df.join(lookup_df, "key", "left" if outer else "inner")
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )


def test_footprint_prunes_to_batch_sensors_and_months(
    spark, sandbox, many_buckets, capsys
):
    stored_rows = [
        reading(sensor_id, at(days=day)) for sensor_id in (1, 2) for day in (0, 40, 70)
    ]
    table = replace_readings(hourly(spark, stored_rows), sandbox.table("readings"))
    batch_df = hourly(spark, [reading(1, at(days=1)), reading(2, at(days=71))])
    candidates_df = table.footprint(batch_df).near
    assert collect_rows(
        candidates_df, "sensor_id", layouts.READING_MONTH_PARTITION.name
    ) == [(1, "2024-01"), (2, "2024-03")]
    candidates_df.explain("formatted")
    (partition_filters,) = re.findall(
        r"PartitionFilters: (.*)", capsys.readouterr().out
    )
    assert re.search(
        r"utc_month#\d+ IN \(2024-01,2024-03\)", partition_filters
    ) and re.search(r"bucket#\d+ IN", partition_filters)


@pytest.mark.parametrize(
    ("broadcast_rows", "shuffled"),
    [(1, [3, 20, 40]), (0, [1, 3, 5, 5, 6, 7, 20, 40])],
    ids=["few spans", "many spans"],
)
def test_merge_shuffles_only_stored_rows_near_changed_keys(
    spark, sandbox, monkeypatch, broadcast_rows, shuffled
):
    stored_rows = [reading(1, at(hour), float(hour)) for hour in (1, 2, 2, 3, 5, 5)]
    stored_rows += [
        reading(2, at(2), 6.0),
        reading(None, at(2), 7.0),
        reading(1, at(days=40), 8.0),
    ]
    table = replace_readings(hourly(spark, stored_rows), sandbox.table("readings"))
    original_rewrite = tables.Table.rewrite
    shuffled_values = []

    def spy_rewrite(self, df, *args):
        shuffled_values.extend(collect_values(df, "value"))
        original_rewrite(self, df, *args)

    monkeypatch.setattr(tables.Table, "rewrite", spy_rewrite)
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(balance, "BROADCAST_ROWS", broadcast_rows)
    maintain.merge_revisions(
        staged(spark, [reading(1, at(2), 20.0), reading(1, at(4), 40.0)]), table.name
    )
    assert shuffled_values == shuffled
    unchanged_rows = [(value, "kept") for value in (1, 3, 5, 5, 6, 7, 8)]
    assert collect_rows(maintain.with_last_action(table), "value", "action") == [
        *unchanged_rows,
        (20, "updated"),
        (40, "inserted"),
    ]


def test_queries_match_on_tables_with_large_files(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    query_names = [
        "upsert_revised_readings",
        "merge_location_listing",
        "refresh_daily_summary",
        "stream_reporting_sessions",
    ]
    assert_queries_match(spark, awkward_dir, *query_names)


def test_deduplication_and_month_partitioning_share_one_shuffle(spark, sandbox, capsys):
    readings_df = hourly(
        spark, [reading(n % 5, at(days=n % 90), float(n)) for n in range(200)]
    )
    deduplicated_df = deduplicate_by_first_arrival(
        repartition_by_time_range(readings_df)
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    with jointly_overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table = replace_readings(
            deduplicated_df, sandbox.table("readings"), gathered=True
        )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        n_tasks
        <= len(list_table_files(spark, table.name))
        < n_tasks + len(table.partitions())
    )
    assert collect_values(table.read(), "value") == list(range(90))


def test_queries_match_on_bucketed_tables(spark, awkward_dir, many_buckets):
    query_names = [
        "push_staged_new_rows",
        "pull_and_push_latest",
        "upsert_revised_readings",
        "refresh_daily_summary",
    ]
    query_names += [
        "compact_hourly",
        "stream_reporting_sessions",
        "stream_sensor_coverage",
    ]
    assert_queries_match(spark, awkward_dir, *query_names)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_sensors", {"sensor_id"}),
        ("gap_report", {"sensor_id", "datetime_from_utc"}),
        ("daily_summary", {"ingest_seq", "sensor_id", "value", "datetime_from_utc"}),
        ("quota_usage_by_minute", {"status", "rate_remaining", "fetched_at"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("readings_for_sensors", "GreaterThanOrEqual(datetime_from_utc"),
        ("scan_measurements", "EqualTo(endpoint"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in "".join(re.findall(r"PushedFilters: (.*)", plan_of(name)))


@pytest.mark.parametrize(
    "name", ["daily_summary", "fill_short_gaps", "forecast_hourly", "spike_outliers"]
)
def test_time_series_queries_use_two_shuffles_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert "partial_min_by" in plan
    assert not re.search("Python|Pandas|Arrow", plan)


def test_duplicate_keys_are_dropped_before_shuffle(spark, sample_dir, capsys):
    deduplicate_by_first_arrival(load(spark, sample_dir, "hourly")).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_flattening_parses_each_body_once(plan_of):
    body_parse_prefixes = re.findall(
        r"(THEN )?from_json\(StructField\(seal_", plan_of("scan_measurements")
    )
    # The second from_json call is a fallback for bodies that the first fails to parse.
    assert sorted(body_parse_prefixes) == ["", "THEN "]


def test_input_marked_deduplicated_gives_same_result_with_one_shuffle(
    spark, awkward_dir, capsys
):
    readings_df = load(spark, awkward_dir, "hourly")
    deduplicated_df = mark_deduplicated(
        checkpoint(deduplicate_by_first_arrival(readings_df))
    )
    compute_diurnal_profile(deduplicated_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_table(
        compute_diurnal_profile(deduplicated_df).toArrow(),
        compute_diurnal_profile(readings_df).toArrow(),
    )
