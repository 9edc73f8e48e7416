import pytest
from pyspark.sql import functions as F

from coursepulse.streaming import tables
from coursepulse.streaming.tables import BatchTable
from tests.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def frequent_folds(monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 3)
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)


def make_sum_table(folder):
    return BatchTable(
        folder, "id bigint", lambda df: df.select(F.sum("id").alias("id"))
    )


def test_counts_each_batch_once_across_compactions_replays_and_restarts(spark, folder):
    table = make_sum_table(folder)
    for batch_id in range(10):
        batch_df = spark.range(2**batch_id, 2**batch_id + 1)
        table.add(batch_df, batch_id)
        if batch_id in (2, 4, 8):
            table = make_sum_table(folder)
            table.add(batch_df, batch_id)
        assert collect_sorted_rows(table.read()) == [(2 ** (batch_id + 1) - 1,)]
    assert collect_sorted_rows(table.read(before=9)) == [(2**9 - 1,)]


def test_compaction_limits_directory_count(spark, folder):
    table = make_sum_table(folder)
    for batch_id in range(11):
        table.add(spark.range(2), batch_id)
    assert collect_sorted_rows(table.read()) == [(11,)]
    assert len(folder.find("*")) == 3


def test_cleanup_only_deletes_directories_from_current_run(spark, folder):
    BatchTable(folder, "id bigint").replace(spark.range(9), 0)
    previous_run_dirs = folder.find("*")
    table = BatchTable(folder, "id bigint")
    for batch_id in range(1, 6):
        table.replace(spark.range(batch_id), batch_id)
    assert table.read().count() == 5
    assert folder.find("*")[:-2] == previous_run_dirs


def test_failed_write_is_not_visible_to_readers(spark, folder):
    table = BatchTable(folder, "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(1), 0)
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) as id"), 1
        )
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_only_table_is_compacted_up_to_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDS_OF_A_LOG", 1)
    table = BatchTable(folder, "id bigint")
    for batch_id in range(10):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(10)]
    assert len(folder.find("*")) == 4
