"""Streaming deduplication of charge events, however often or late they are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse import schemas
from coursepulse.plans.payments import flatten_charges
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.streaming.running import (
    TRIGGER_INTERVAL,
    TableStream,
    start_foreach_batch,
)
from coursepulse.streaming.tables import BatchTable

_DELIVERY_COLUMNS = ("arrived_at", "created", "amount", "paid")


def flag_new_ids(charges: DataFrame) -> DataFrame:
    """Add an `is_new` marker row to a flattened charge stream the first time each id appears."""
    deliveries = charges.where("id is not null").select("id", *_DELIVERY_COLUMNS)
    new_ids = deliveries.select("id").dropDuplicates().withColumn("is_new", F.lit(True))
    return deliveries.unionByName(new_ids, allowMissingColumns=True)


def get_first_deliveries(batch: DataFrame) -> DataFrame:
    """Return the earliest delivery of each id flagged `is_new`, breaking ties by highest amount."""
    sort_key = F.struct(
        "arrived_at", F.isnull("amount"), F.bitwise_not("amount"), "created", "paid"
    )
    first_delivery = F.min_by(
        F.struct(*_DELIVERY_COLUMNS), F.when(F.isnull("is_new"), sort_key)
    ).alias("first")
    first_per_id = batch.groupBy("id").agg(
        first_delivery, F.bool_or("is_new").alias("is_new")
    )
    return first_per_id.where("is_new").select("id", "first.*")


class UniqueCharges(TableStream):
    """Appends first deliveries to the output, and raw charges with a null id to `quarantine`.

    Ids are never evicted from the state store, since a redelivery can arrive weeks later.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._output = BatchTable(
            folder / "output",
            "id string, arrived_at timestamp, created timestamp, amount bigint, paid boolean",
        )
        self.quarantine = BatchTable(
            folder / "quarantine/output", schemas.TABLES["charge_events"]
        )

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        charges = self._tables.stream("charge_events")
        flagged_charges = flag_new_ids(flatten_charges(charges))
        null_id_charges = charges.where("id is null")
        return [
            start_foreach_batch(flagged_charges, self._process, self._folder, interval),
            start_foreach_batch(
                null_id_charges,
                self.quarantine.add,
                self._folder / "quarantine",
                interval,
            ),
        ]

    def read(self) -> DataFrame:
        return self._output.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._output.add(get_first_deliveries(batch), batch_id)


def charges_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the charge events and return the first delivery of each id."""
    return UniqueCharges.run_once(spark, data_dir)
