"""Properties of the physical plans that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from coursepulse.definitions import load_sql
from coursepulse.domain import COURSE_VIEW
from coursepulse.functions.payloads import field, with_document
from coursepulse.operators.groups import with_group_aggregates, with_keys_of
from coursepulse.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    with_lookup,
)
from coursepulse.operators.ordered import sliced_by_range
from coursepulse.plans.audits import deliveries
from coursepulse.plans.audits.charges import price_mismatch_audit
from coursepulse.plans.audits.deliveries import late_event_audit
from coursepulse.plans.ingest.landing import Landing
from coursepulse.plans.reports import courses
from coursepulse.plans.reports.courses import view_log
from coursepulse.plans.reports.rankings import top_courses_24h, viewers_and_buyers_24h
from coursepulse.plans.reports.revenue import revenue_rollup
from coursepulse.plans.warehouse.daily import run_daily_load
from coursepulse.plans.warehouse.marts import read_payments
from coursepulse.plans.warehouse.payment_fact import with_stored_versions
from coursepulse.plans.warehouse.staging import Staging
from coursepulse.session import overridden
from coursepulse.sources.database import ParquetDatabase
from coursepulse.sources.dated import later_than
from coursepulse.sources.lake import Lake
from coursepulse.sources.tables import Tables
from tests.building import make_event
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql

# Makes Spark treat the test's rows as it would treat large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.collect()
        rows.explain()
        return capsys.readouterr().out.rpartition("\n+- == Initial Plan ==")[0]

    return explain


@pytest.fixture
def scans_of(capsys):
    def explain(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_and_columns_reach_the_scan(spark, sample_dir, scans_of):
    plan = scans_of(top_courses_24h(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(eventname,", plan)
    assert re.search(r"PushedFilters: \[.*EqualTo\(format,topics\)", plan)
    assert "extra:string" not in plan


def test_nested_charge_fields_are_pruned(spark, sample_dir, scans_of):
    plan = scans_of(read_payments(Tables(spark, sample_dir)))
    assert (
        "struct<amount:bigint,metadata:struct<itemid:string,userid:string>,paid:boolean>"
        in plan
    )


def test_redeliveries_are_thinned_out_before_the_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(read_payments(Tables(spark, sample_dir)))
    assert re.search(
        r"Exchange hashpartitioning\(payment_id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_filters_repeat_neither_the_quick_nor_the_careful_parse(
    spark, sample_dir, plan_of
):
    records = Tables(spark, sample_dir).read("topic_records")
    documents = with_document(records, "userid bigint, host string")
    users = documents.select(field("userid").alias("user"), field("host"))
    plan = plan_of(users.where("user > 1").distinct())
    assert (plan.count("from_json(ArrayType"), plan.count("from_json(StructField")) == (
        1,
        2,
    )


def test_the_high_water_mark_prunes_dates(spark, odd_dir, folder, scans_of):
    staging = Staging(Tables(spark, odd_dir), folder)
    staging.rebuild("learning_events")
    newer = later_than("timecreated", F.expr("timestamp '2025-03-20 12:00:00Z'"))
    plan = scans_of(staging.read("learning_events").where(newer))
    assert re.search(r"PartitionFilters: \[[^\]]*date_key#\d+ >= 2025-03-20", plan)


@pytest.mark.parametrize(
    "query", [top_courses_24h, price_mismatch_audit, late_event_audit]
)
def test_nothing_is_broadcast_beyond_sparks_size_check(
    spark, sample_dir, plan_of, query
):
    assert "BroadcastHashJoin" in plan_of(query(spark, sample_dir))
    with overridden(spark, LARGE_TABLE_CONF):
        assert "Broadcast" not in plan_of(query(spark, sample_dir))


def test_the_broadcast_hint_gives_way_beyond_its_row_limit(spark, plan_of):
    def plan_for(count):
        return plan_of(
            spark.range(9).join(broadcast_if_small(spark.range(3), count), "id")
        )

    with overridden(spark, LARGE_TABLE_CONF):
        assert "BroadcastHashJoin" in plan_for(MAX_BROADCAST_ROWS)
        assert "SortMergeJoin" in plan_for(MAX_BROADCAST_ROWS + 1)


def test_a_semi_join_is_split_when_both_sides_have_a_hot_key(spark, plan_of):
    rows = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )
    with overridden(spark, LARGE_TABLE_CONF):
        assert "skew=true" in plan_of(with_keys_of(rows, rows, ["key"]))


def test_a_hot_group_is_split_when_its_total_is_joined_back(spark, plan_of):
    rows = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )
    with overridden(spark, LARGE_TABLE_CONF):
        assert "skew=true" in plan_of(
            with_group_aggregates(rows, ["key"], total=F.sum("id"))
        )


def test_a_merge_shuffles_only_the_stored_payments_that_it_may_replace(spark, plan_of):
    version = [
        f"id as {name}"
        for name in "date_key arrived_at amount first_run last_run".split()
    ]
    stored = spark.range(50_000).selectExpr("string(id) as payment_id", *version)
    incoming = spark.range(49_990, 50_010).selectExpr("string(id) as payment_id")
    with overridden(spark, LARGE_TABLE_CONF):
        versions = with_stored_versions(incoming, stored)
        filtered_scan = (
            plan_of(versions).partition("Range (0, 50000")[0].rpartition("Exchange")[2]
        )
    assert re.search("BroadcastHashJoin .*LeftSemi", filtered_scan)
    assert versions.where("stored is not null").count() == 10


def test_null_and_zero_ids_are_spread_over_all_tasks(spark):
    rows = spark.range(9000).selectExpr(
        "id", "elt(id % 3 + 1, null, 0, id)::bigint as key"
    )
    lookup = spark.range(6).selectExpr("id as key", "-id as value")
    with overridden(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined = with_lookup(rows, lookup, "key")
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert max(size for _, size in tasks) < 2500
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            rows.join(lookup, "key", "left").select(joined.columns)
        )


def test_reports_on_a_lake_read_its_last_dates_and_its_fact(
    spark, odd_dir, site, folder, scans_of
):
    tables = Tables(spark, odd_dir)
    lake = Lake(folder)
    run_daily_load(Landing(site.topics, lake), ParquetDatabase(tables), history=tables)
    pruned = r"PartitionFilters: \[[^\]]*date_key#\d+ >= 2025-03-20"
    wanted = {
        top_courses_24h: pruned,
        viewers_and_buyers_24h: pruned,
        revenue_rollup: "fact_pay",
    }
    for query, pattern in wanted.items():
        on_lake = query(spark, lake.raw.folder.path)
        assert re.search(
            pattern, scans_of(on_lake)
        ) and "_events.parquet" not in scans_of(on_lake)
        assert collect_sorted_rows(on_lake) == collect_sorted_rows(
            query(spark, odd_dir)
        )


@pytest.mark.parametrize(
    ("module", "query"), [(deliveries, late_event_audit), (courses, view_log)]
)
def test_a_burst_of_ten_minutes_is_sorted_by_many_tasks(
    spark, site, monkeypatch, module, query
):
    def recorded(*arguments):
        sliced.append(sliced_by_range(*arguments))
        return sliced[-1]

    sliced = []
    monkeypatch.setattr(module, "sliced_by_range", recorded)
    burst = [make_event(COURSE_VIEW, 1, n % 599, n, arrived=n % 3) for n in range(3000)]
    site.add("learning_events", *burst)
    with overridden(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        assert_tables_equal(
            query(spark, site.path), run_sql(load_sql(query.__name__), site.path)
        )
    assert sliced[0].select("_slice").distinct().count() >= 8
