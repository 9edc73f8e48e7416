from dataclasses import replace
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coursepulse.domain import LOGIN
from coursepulse.plans.ingest.gate import gate
from coursepulse.plans.ingest.landing import Landing
from coursepulse.sources.lake import Lake
from coursepulse.sources.offsets import OffsetStore
from coursepulse.sources.tables import Tables
from tests.building import make_charge_json, list_data_files, make_event_json, local
from tests.comparing import collect_sorted_rows

EVENING = datetime(2025, 3, 7, 18, 30, tzinfo=UTC)
NEXT_DAY = datetime(2025, 3, 8, 18, 30, tzinfo=UTC)


@pytest.fixture
def landing(site, folder):
    return Landing(site.topics, Lake(folder))


def logins(*user_ids):
    return [make_event_json(LOGIN, user_id, 0) for user_id in user_ids]


def read_landed_user_ids(landing):
    return [
        user_id
        for (user_id,) in collect_sorted_rows(
            landing.landed("learning").select("userid")
        )
    ]


def test_only_messages_with_valid_token_reach_source_topic(site):
    # Dummy tokens.
    valid = '{"token": "open-sesame"}'
    invalid = '{"token": "Open-sesame"}'
    site.post("learning", valid, invalid, "{}", f"[{valid}]")
    site.post("payments", valid)
    records_df = gate(site.tables.read("inbound_messages"), "open-sesame")
    assert collect_sorted_rows(
        records_df.select("record_offset", "topic", "verdict")
    ) == [
        (0, "source", "accepted"),
        (1, "refused", "rejected"),
        (2, "refused", "rejected"),
        (3, "refused", "malformed"),
    ]


def test_files_respect_record_limit_and_are_partitioned_by_local_run_time(
    site, landing
):
    site.send("learning", *logins(*range(40)))
    replace(landing, records_per_file=2).land("learning", EVENING)
    run_dir = landing.lake.landing / "learning/date=2025-03-08/hour=01/run=1"
    row_counts = [
        pq.read_metadata(local(run_dir) / name).num_rows
        for name in list_data_files(run_dir)
    ]
    assert run_dir.is_complete() and (sum(row_counts), max(row_counts)) == (40, 2)


def test_invalid_payloads_are_quarantined_and_offsets_committed(site, landing):
    site.send("learning", *logins(1), "[1]", None)
    landing.land("learning")
    quarantined_df = landing.quarantined("learning").select("record_offset", "payload")
    assert collect_sorted_rows(quarantined_df) == [(1, "[1]"), (2, None)]
    assert read_landed_user_ids(landing) == [1]
    assert landing.lake.offsets.offsets("learning") == {0: 3}


def test_runs_resume_and_idle_partitions_keep_their_offsets(site, landing, folder):
    site.send("learning", *logins(1, 2))
    site.send("learning", *logins(3), partition=1)
    site.send("payments", make_charge_json("a", 0), "17")
    site.send("errors", None)
    landing.land_all()
    site.send("learning", *logins(4))
    assert collect_sorted_rows(landing.preview("learning").select("userid")) == [(4,)]
    landing.land_all()

    assert read_landed_user_ids(landing) == [1, 2, 3, 4]
    expected_offsets = [
        ("errors", 0, 1),
        ("learning", 0, 3),
        ("learning", 1, 1),
        ("payments", 0, 2),
    ]
    assert collect_sorted_rows(landing.lake.offsets.table()) == expected_offsets
    counts_df = landing.record_counts().groupBy("topic", "partition_id").sum("records")
    assert collect_sorted_rows(counts_df) == expected_offsets

    paths_before = set(local(folder).rglob("*"))
    landing.land_all()
    assert set(local(folder).rglob("*")) == paths_before


@pytest.mark.parametrize("stop_in", [(OffsetStore, "commit"), (Landing, "_write")])
def test_failed_run_recovers_without_data_loss_or_duplicates(site, landing, stop_in):
    site.send("learning", *logins(1, 2), "bad")
    with patch.object(*stop_in, side_effect=OSError), pytest.raises(OSError):
        landing.land("learning", EVENING)
    assert landing.lake.offsets.offsets("learning") == {}

    site.send("learning", *logins(3))
    landing.land("learning", NEXT_DAY)
    assert read_landed_user_ids(landing) == [1, 2, 3]
    assert landing.quarantined("learning").count() == 1
    assert landing.lake.offsets.offsets("learning") == {0: 4}


def test_imported_offsets_do_not_overwrite_newer_offsets(site, landing):
    site.add(
        "stored_offsets", {"topic": "learning", "partition_id": 0, "next_offset": 1}
    )
    site.send("learning", *logins(1, 2))
    for _ in range(2):
        landing.lake.offsets.adopt(site.tables.read("stored_offsets"))
        landing.land("learning")
    assert read_landed_user_ids(landing) == [2]


def test_nested_charge_fields_round_trip_through_json_and_landing(
    spark, sample_dir, site, landing
):
    charges_df = Tables(spark, sample_dir).read("charge_events").drop("arrived_at")
    data_col = F.col("data").withField("object.order", F.col("data.object._order"))
    messages_df = charges_df.withColumns(
        {
            "created": F.unix_seconds("created"),
            "data": data_col.dropFields("object._order"),
        }
    )
    site.send(
        "payments",
        *[
            payload
            for (payload,) in messages_df.select(F.to_json(F.struct("*"))).collect()
        ],
    )
    landing.land("payments")
    landed_df = landing.landed("payments").select(charges_df.columns)
    assert landed_df.schema == charges_df.schema
    assert sorted(map(repr, landed_df.collect())) == sorted(
        map(repr, charges_df.collect())
    )
