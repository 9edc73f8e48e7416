"""Test that operators requiring consistency across tasks stay consistent when tasks are retried."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from coursepulse.llm.near_duplicates import near_duplicate_groups
from coursepulse.llm.packing import packed_documents
from coursepulse.llm.repeats import repeated_passages
from tests.comparing import assert_tables_equal
from tests.test_recovery import (
    SHUFFLE_LOSS_COUNT,
    SHUFFLE_LOSS_INTERVAL_S,
    simulate_shuffle_loss,
)


@pytest.mark.parametrize(
    "query", [near_duplicate_groups, repeated_passages, packed_documents]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_dir, query):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(spark, sample_dir).toArrow())
        for _ in range(SHUFFLE_LOSS_COUNT):
            wait([future], SHUFFLE_LOSS_INTERVAL_S)
            simulate_shuffle_loss(spark)
    assert_tables_equal(query(spark, sample_dir), future.result())
