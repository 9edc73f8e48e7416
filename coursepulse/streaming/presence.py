"""User presence tracking from the stream of logins and logouts."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursepulse.plans.activity import latest_presence, presence_changes
from coursepulse.plans.lookups import read_user_names
from coursepulse.session import cached, run_in_parallel
from coursepulse.sources.database import Database
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.streaming import small
from coursepulse.streaming.running import (
    TRIGGER_INTERVAL,
    TableStream,
    start_foreach_batch,
)
from coursepulse.streaming.tables import BatchTable, Clock, ServedTable, ServedView


class Presence:
    """Serves each user's online flag, the names of online users and the online user count.

    Changes are ordered by event time, so a late or duplicate event never overrides a newer one.
    Each batch writes flags only for its own users and updates the count incrementally. Names are
    looked up at read time. All three outputs expire together, one day after the last batch with a
    login or logout.
    """

    def __init__(self, lookups: Database, folder: Folder, clock: Clock = time.time):
        self._lookups = lookups
        self._flags = BatchTable(
            folder / "served/online_flags",
            "user_id bigint, changed_at timestamp, is_logout boolean",
            latest_presence,
        )
        self._count = ServedTable(folder / "served/online_count", "users bigint", clock)
        self.served = {
            "online_flags": ServedView(self._named_flags, self._count),
            "online_names": ServedView(self._online_names, self._count),
            "online_count": self._count,
        }

    def update(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and changes.isEmpty():
            return
        has_expired = self._count.has_expired(before=batch_id)
        before_batch_id = 0 if has_expired else batch_id
        filter_to_batch_users = partial(
            small.narrowed_to, others=changes, by=["user_id"]
        )
        previous_flags = self._flags.read(before_batch_id, only=filter_to_batch_users)
        current_flags = latest_presence(changes.union(previous_flags))
        online_count = (
            self._count.last_published(before_batch_id)
            .union(previous_flags.where("not is_logout").selectExpr("-1L"))
            .union(current_flags.where("not is_logout").selectExpr("1L"))
            .selectExpr("coalesce(sum(users), 0) as users")
        )
        write_flags = self._flags.replace if has_expired else self._flags.add
        writes = [(write_flags, changes), (self._count.publish, online_count)]
        jobs = [partial(write, df, batch_id) for write, df in writes]
        run_in_parallel(changes.sparkSession, jobs)

    def _named_flags(self) -> DataFrame:
        flags_with_names = self._flags.read().join(
            read_user_names(self._lookups), "user_id", "left"
        )
        return flags_with_names.selectExpr(
            "user_id", "not is_logout as online", "changed_at", "user_name as full_name"
        )

    def _online_names(self) -> DataFrame:
        return (
            self._named_flags().where("online").select("full_name").dropna().distinct()
        )


class OnlineUsers(TableStream):
    """Runs presence tracking as a standalone job over the raw learning events table."""

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        # Use a fixed clock so that the flags never expire.
        self.presence = Presence(tables, folder, clock=lambda: 0)

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        changes = presence_changes(self._tables.stream("learning_events"))
        return [start_foreach_batch(changes, self._process, self._folder, interval)]

    def read(self) -> DataFrame:
        return self.presence.served["online_flags"].read()

    def _process(self, changes: DataFrame, batch_id: int) -> None:
        with cached(latest_presence(changes)) as latest_changes:
            self.presence.update(latest_changes, batch_id)


def online_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logins and logouts, and return each user's final online flag and name."""
    return OnlineUsers.run_once(spark, data_dir)
