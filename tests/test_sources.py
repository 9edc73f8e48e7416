import json
from unittest.mock import MagicMock

import pytest

from coursepulse.session import DEFAULTS, apply_defaults, run_in_parallel
from coursepulse.sources.database import JdbcDatabase
from coursepulse.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    create_scratch_folder,
    shared_checkpoint_dir,
)
from coursepulse.sources.tables import write_new_table
from coursepulse.sources.topics import KafkaTopics
from tests.building import at
from tests.comparing import collect_sorted_rows

# Dummy broker address.
KAFKA_OPTIONS = {"kafka.bootstrap.servers": "broker.invalid:9092"}


def _make_session(master, checkpoint_dir):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_folders_are_unique_and_under_shared_checkpoint_dir(spark):
    shared_path = Folder(spark, shared_checkpoint_dir(spark)).path
    first_path, second_path = (
        create_scratch_folder(spark, "test").path for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(shared_path)
    assert (
        shared_checkpoint_dir(_make_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = _make_session("local[2]", None)
    checkpoint_dir = shared_checkpoint_dir(local_session)
    local_session.conf.set.assert_called_once_with(CHECKPOINT_SETTING, checkpoint_dir)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_checkpoint_dir(_make_session("yarn", None))


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(overridden_key, "TIMESTAMP_MILLIS")
    apply_defaults(session)
    expected = DEFAULTS | {overridden_key: "TIMESTAMP_MILLIS"}
    assert {key: session.conf.get(key) for key in DEFAULTS} == expected


def test_parallel_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_folders_with_glob_characters_and_spaces(spark, folder):
    special_folder = folder / "a [b] {c}"
    assert write_new_table(spark.range(3), special_folder).count() == 3
    special_folder.write_text("note.txt", "é")
    assert (special_folder.find("*.txt"), special_folder.read_text("note.txt")) == (
        ["note.txt"],
        "é",
    )
    with pytest.raises(FileExistsError):
        special_folder.move("_SUCCESS", special_folder / "note.txt")


def test_parquet_topics_read_requested_offset_ranges(site):
    for partition in (0, 1, 2):
        site.send("learning", "a", "b", "c", partition=partition)
    site.send("payments", "d")

    def read_range(*bounds):
        return collect_sorted_rows(
            site.topics.read("learning", *bounds).select("partition_id", "payload")
        )

    assert read_range({0: 2, 1: 3}) == [(0, "c"), (2, "a"), (2, "b"), (2, "c")]
    assert read_range({0: 1}, {0: 2, 2: 1}) == [(0, "b"), (2, "a")]


def test_kafka_partitions_without_offset_start_at_earliest():
    kafka = KafkaTopics(MagicMock(), KAFKA_OPTIONS, {"learning": 3})
    assert kafka.read_options("learning", {}) == {
        **KAFKA_OPTIONS,
        "subscribe": "learning",
        "startingOffsets": "earliest",
    }
    starting_offsets = json.loads(
        kafka.read_options("learning", {1: 7})["startingOffsets"]
    )
    assert starting_offsets == {"learning": {"0": -2, "1": 7, "2": -2}}


def test_kafka_bounded_read_assigns_only_partitions_with_end_offsets():
    options = KafkaTopics(MagicMock(), {}).read_options(
        "learning", {0: 4, 1: 7}, {1: 9, 2: 3}
    )
    assert {key: json.loads(value)["learning"] for key, value in options.items()} == {
        "assign": [1, 2],
        "startingOffsets": {"1": 7, "2": -2},
        "endingOffsets": {"1": 9, "2": 3},
    }


def test_kafka_fetches_end_offsets_of_lagging_partitions_without_reading_records():
    session = MagicMock()
    kafka_package = session._jvm.org.apache.kafka
    kafka_package.common.TopicPartition = lambda _, partition_id: partition_id
    consumer = kafka_package.clients.consumer.KafkaConsumer.return_value
    consumer.partitionsFor.return_value = [
        MagicMock(partition=lambda n=n: n) for n in range(4)
    ]
    consumer.beginningOffsets.return_value = {0: 0, 1: 0, 2: 5, 3: 5}
    consumer.endOffsets.return_value = {0: 4, 1: 9, 2: 5, 3: 6}
    topics = KafkaTopics(session, KAFKA_OPTIONS | {"minPartitions": "9"})
    assert topics.end("learning", {0: 4, 1: 7}) == {1: 9, 3: 6}
    consumer_config = kafka_package.clients.consumer.KafkaConsumer.call_args.args[0]
    assert list(consumer_config) == ["bootstrap.servers"]
    assert consumer.close.called and not session.read.format.called


def test_kafka_records_are_normalized_to_common_schema(spark):
    session = MagicMock()
    session.read.format().options().load.return_value = spark.sql(
        "select binary('é') as value, 'learning' as topic, 2 as partition, 5L as offset,"
        " timestamp '2025-03-07 00:00:00Z' as timestamp"
    )
    records_df = KafkaTopics(session, KAFKA_OPTIONS).read("learning", {})
    assert collect_sorted_rows(records_df) == [(2, 5, at(0), "é", "learning")]


@pytest.mark.parametrize(
    ("id_range", "partitioning"),
    [
        (
            (3, 90),
            {
                "partitionColumn": "id",
                "lowerBound": 3,
                "upperBound": 90,
                "numPartitions": 4,
            },
        ),
        ((None, None), {}),
    ],
)
def test_jdbc_reads_are_partitioned_by_id(id_range, partitioning):
    session = MagicMock()
    option_mock = session.read.format().options().option
    option_mock().load().first.return_value = id_range
    JdbcDatabase(session, {}, {"courses": "site_course"}, connections=4).read("courses")
    assert option_mock.call_args.args == ("dbtable", "site_course")
    assert option_mock.return_value.load.call_args.kwargs == partitioning
