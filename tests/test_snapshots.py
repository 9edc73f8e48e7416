from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from coursepulse.plans.ingest.snapshots import take_snapshot
from coursepulse.sources.tables import Tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def raw(spark, folder):
    return Tables(spark, folder.path)


def database(*read_results):
    return Mock(read=Mock(side_effect=read_results))


def read_snapshot_ids(raw):
    return collect_sorted_rows(raw.read("courses").select("id"))


def test_snapshot_overwrites_previous_even_when_empty(spark, raw):
    source = database(spark.range(3), spark.range(5, 6), spark.range(0))
    for expected in ([(0,), (1,), (2,)], [(5,)], []):
        take_snapshot(source, "courses", raw)
        assert read_snapshot_ids(raw) == expected


def test_credentials_are_never_written(spark, raw):
    # Dummy credentials.
    users_df = spark.sql(
        "select 1L as id, 'x' as password, 'y' as SECRET, 'Hue' as city"
    )
    take_snapshot(database(users_df), "platform_users", raw)
    stored_df = spark.read.parquet(raw.location("platform_users").path)
    assert stored_df.drop("snapshot").columns == ["id", "city"]


def test_snapshot_succeeds_on_third_attempt(spark, raw):
    take_snapshot(
        database(OSError(), OSError(), spark.range(1)), "courses", raw, delay_s=0
    )
    assert read_snapshot_ids(raw) == [(0,)]


def test_previous_snapshot_is_preserved_when_retries_are_exhausted(spark, raw):
    take_snapshot(database(spark.range(1)), "courses", raw)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) as id"
    )
    source = database(*[failing_df] * 4)
    with pytest.raises(PySparkException, match="lost"):
        take_snapshot(source, "courses", raw, delay_s=0)
    assert source.read.call_count == 3
    assert read_snapshot_ids(raw) == [(0,)]


def test_initial_snapshot_retry_succeeds_after_partial_write(spark, raw):
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) as id"
    )
    take_snapshot(database(failing_df, spark.range(1)), "courses", raw, delay_s=0)
    assert read_snapshot_ids(raw) == [(0,)]


def test_boolean_and_numeric_columns_are_cast_to_schema_types(spark, raw):
    columns = (
        "7bd as id, true as visible, 3S as category, 1Y as marker, false as requested"
    )
    snapshot_df = take_snapshot(
        database(spark.sql(f"select {columns}")), "courses", raw
    )
    assert {dtype for _, dtype in snapshot_df.dtypes} == {"bigint"}
    assert collect_sorted_rows(
        raw.read("courses").select("id", "visible", "category")
    ) == [(7, 1, 3)]


def test_snapshot_requires_table_name(raw):
    with pytest.raises(ValueError, match="name"):
        take_snapshot(database(), "", raw)
