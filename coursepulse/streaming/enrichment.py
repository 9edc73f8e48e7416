"""Enrichment of event streams with names from lookup tables."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import DISCUSSION_TABLE
from coursepulse.functions.numbers import whole_number
from coursepulse.operators.joins import with_lookup
from coursepulse.plans.lookups import (
    read_course_names,
    read_discussion_titles,
    read_item_courses,
    read_user_names,
)
from coursepulse.plans.payments import flatten_charges
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.streaming.running import (
    TRIGGER_INTERVAL,
    TableStream,
    start_foreach_batch,
)
from coursepulse.streaming.tables import BatchTable


class Enrichment(TableStream):
    """Enriches each batch of a stream and appends it to the output exactly once.

    A stream-static join would never refresh the table's initial file listing. Joining inside each
    batch re-reads the lookups, so a new snapshot takes effect in the next batch.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._input = self._stream()
        self._output = BatchTable(
            folder / "output", self._enriched(self._input).schema.toDDL()
        )

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Return the input with only the required columns, since a batch cannot prune its scan."""

    @abstractmethod
    def _enriched(self, df: DataFrame) -> DataFrame:
        """Add names from the lookup tables. Unmatched rows get nulls and are never dropped."""

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        return [start_foreach_batch(self._input, self._process, self._folder, interval)]

    def read(self) -> DataFrame:
        return self._output.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._output.add(self._enriched(batch), batch_id)


class NamedEvents(Enrichment):
    """Adds the user name, course name and, where applicable, discussion title to learning events."""

    def _stream(self) -> DataFrame:
        return self._tables.stream("learning_events").select(
            "eventname", "userid", "courseid", "objectid", "timecreated", "objecttable"
        )

    def _enriched(self, df: DataFrame) -> DataFrame:
        discussion_id = F.when(
            F.col("objecttable") == DISCUSSION_TABLE, F.col("objectid")
        )
        join_keys = {
            "user_id": df.userid,
            "course_id": df.courseid,
            "discussion_id": discussion_id,
        }
        return (
            df.withColumns(join_keys)
            .transform(with_lookup, read_user_names(self._tables), "user_id")
            .transform(with_lookup, read_course_names(self._tables), "course_id")
            .transform(
                with_lookup, read_discussion_titles(self._tables), "discussion_id"
            )
            .drop("objecttable", *join_keys)
        )


class NamedPurchases(Enrichment):
    """Flattens charges into purchases with the purchased course and the amount in currency units."""

    def _stream(self) -> DataFrame:
        return flatten_charges(self._tables.stream("charge_events")).selectExpr(
            "id",
            "created",
            "amount / 100 as amount",
            "metadata_userid as userid",
            "metadata_itemid as itemid",
        )

    def _enriched(self, df: DataFrame) -> DataFrame:
        join_condition = whole_number("itemid") == F.col("enrol_id")
        return df.join(read_item_courses(self._tables), join_condition, "left").drop(
            "enrol_id"
        )


def enrich_learning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning events and add user names, course names and discussion titles."""
    return NamedEvents.run_once(spark, data_dir)


def enrich_charges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the charges into flat purchases, with their course and amount in currency units."""
    return NamedPurchases.run_once(spark, data_dir)
