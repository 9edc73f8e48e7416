"""Test that job results are unchanged when an executor's shuffle files are lost mid-run."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from coursepulse.catalog import all_queries
from coursepulse.definitions import load_sql
from tests.comparing import assert_tables_equal, run_sql

SHUFFLE_LOSS_COUNT = 3
SHUFFLE_LOSS_INTERVAL_S = 0.5


def simulate_shuffle_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    ["buyer_value_ranking", "double_charge_audit", "linked_accounts", "fact_payments"],
)
def test_lost_shuffle_files_are_recomputed(spark, odd_dir, name):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(all_queries()[name], spark, odd_dir)
        for _ in range(SHUFFLE_LOSS_COUNT):
            wait([future], SHUFFLE_LOSS_INTERVAL_S)
            simulate_shuffle_loss(spark)
    for _ in range(2):
        assert_tables_equal(future.result(), run_sql(load_sql(name), odd_dir))
        simulate_shuffle_loss(spark)
