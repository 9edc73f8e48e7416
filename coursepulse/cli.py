"""Run the batch loads, the live jobs or a single query."""

import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from coursepulse.catalog import TABLE_STREAMS, all_queries
from coursepulse.domain import SOURCE_TOPIC
from coursepulse.plans.alert_rule import AlertRule
from coursepulse.plans.ingest.changes import log_changes
from coursepulse.plans.ingest.compaction import compact
from coursepulse.plans.ingest.erasure import erase_accounts, find_deleted_accounts
from coursepulse.plans.ingest.landing import LANDED_TOPICS, RECORDS_PER_FILE, Landing
from coursepulse.plans.ingest.raw_load import RAW_TABLES, RawLoader
from coursepulse.plans.ingest.snapshots import take_snapshot
from coursepulse.plans.reports.institutions import build_institution_report
from coursepulse.plans.warehouse.anonymising import erase_from_warehouse
from coursepulse.plans.warehouse.daily import (
    run_daily_load,
    update_marts,
    update_staging,
)
from coursepulse.plans.warehouse.marts import Marts
from coursepulse.plans.warehouse.reloads import reload_database, restate
from coursepulse.plans.warehouse.staging import Staging
from coursepulse.schemas import EVENT_TIME_COLUMNS
from coursepulse.session import build_session
from coursepulse.sources.database import Database, JdbcDatabase, ParquetDatabase
from coursepulse.sources.folders import Folder
from coursepulse.sources.lake import Lake
from coursepulse.sources.offsets import collect_offsets_by_topic
from coursepulse.sources.tables import Tables
from coursepulse.sources.topics import (
    KafkaTopics,
    Offsets,
    ParquetTopics,
    Topics,
    stream_posts,
)
from coursepulse.streaming.alerts import ALERT_INTERVAL, log_message
from coursepulse.streaming.flow import run_live_flow
from coursepulse.streaming.live import (
    DASHBOARDS,
    create_alert,
    create_dashboard,
    start_live,
)
from coursepulse.streaming.router import (
    start_webhook_ingest,
    start_replay,
    start_router,
)
from coursepulse.streaming.running import CATCH_UP, TRIGGER_INTERVAL, await_queries

_CLI_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of raw tables, such as a lake's raw layer",
    },
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--state": {
        "required": True,
        "help": "folder for the job's position, state and output",
    },
    "--topics": {
        "required": True,
        "help": "Parquet table of records, or a Kafka .toml file",
    },
    "--to": {
        "required": True,
        "help": "Parquet table or Kafka .toml file to send records to",
    },
    "--database": {
        "required": True,
        "help": "folder of Parquet exports, or a JDBC .toml file",
    },
    "--token-file": {
        "required": True,
        "type": Path,
        "help": "file with the shared token",
    },
    "--history": {
        "help": "folder of raw event tables that a new lake continues, in place"
    },
    "--full": {
        "action": "store_true",
        "help": "rebuild from all raw rows, not just the new ones",
    },
    "--totals": {
        "action": "store_true",
        "help": "show the facts' totals for the newest dates",
    },
    "--offsets": {"help": "Parquet table of the offsets to begin at, the first time"},
    "--output": {
        "help": "new folder to write the result to; without it, the result is shown"
    },
    "--records-per-file": {"type": int, "default": RECORDS_PER_FILE},
    "--interval": {
        "default": TRIGGER_INTERVAL,
        "help": "time between triggers (%(default)s)",
    },
    "--alert-interval": {
        "default": ALERT_INTERVAL,
        "help": "the same for alerts (%(default)s)",
    },
    "--max-bytes-per-trigger": {
        "help": "divide a backlog of Parquet topics among triggers"
    },
    "--keep-history": {
        "action": "store_true",
        "help": "record what every trigger has served",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--threshold": {
        "type": int,
        "default": AlertRule.threshold,
        "help": "alert above this count",
    },
    "--notifier": {
        "type": resolve_name,
        "default": log_message,
        "help": "function to call with each alert message, as package.module:function",
    },
}
_LANDING_OPTIONS = ("--lake", "--topics", "--offsets", "--records-per-file")
_STREAM_OPTIONS = ("--state", "--interval", "--once")
_SOURCE_OPTIONS = ("--topics", "--offsets", "--max-bytes-per-trigger")
_ALERT_OPTIONS = ("--alert-interval", "--threshold", "--notifier")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coursepulse").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        args.run(build_session(f"coursepulse {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="coursepulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in options:
            sub.add_argument(option, **_CLI_OPTIONS[option])
        return sub

    command(_daily, *_LANDING_OPTIONS, "--database", "--history", "--full", "--totals")
    command(_land, *_LANDING_OPTIONS).add_argument(
        "topic", nargs="+", choices=LANDED_TOPICS
    )
    command(_preview, "--lake", "--topics").add_argument("topic", choices=LANDED_TOPICS)
    command(_load, "--lake").add_argument("topic", choices=RAW_TABLES)
    command(_snapshot, "--lake", "--database").add_argument("table")
    compaction = command(_compact, "--data")
    compaction.add_argument("table", choices=EVENT_TIME_COLUMNS)
    compaction.add_argument("target", help="new folder for the compacted table")
    command(_staging, "--lake", "--full")
    command(_marts, "--lake", "--full", "--totals")
    command(_changes, "--lake", "--database")
    command(_erase, "--lake", "--database")
    command(_reload, "--lake", "--database")
    command(_restate, "--lake")
    command(_institutions, "--lake", "--output")
    posts = ("--data", "--to", "--token-file", *_STREAM_OPTIONS)
    command(_flow, *posts, "--database", *_ALERT_OPTIONS)
    command(_gate, *posts)
    command(_route, "--topics", "--to", *_STREAM_OPTIONS)
    command(_replay, "--topics", "--state")
    watching = (*_SOURCE_OPTIONS, *_ALERT_OPTIONS)
    for per_topic in (
        command(_live, "--database", "--keep-history", *_STREAM_OPTIONS, *watching),
        command(_alert, "--state", "--once", *watching),
        command(_dashboard, "--database", "--state"),
    ):
        per_topic.add_argument("topic", choices=DASHBOARDS)
    command(_stream, "--data", *_STREAM_OPTIONS).add_argument(
        "job", choices=TABLE_STREAMS
    )
    query = command(_query, "--data", "--output")
    query.add_argument("name", choices=all_queries(), metavar="name")
    commands.add_parser("list", help="List the queries.")
    return parser


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run the whole daily load, from the topics to the star schema."""
    history = Tables(spark, args.history) if args.history else None
    database = _database(spark, args)
    totals = run_daily_load(_landing(spark, args), database, history, args.full)
    if args.totals:
        _show_latest(totals, "date_key")


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land the unread records of the given topics."""
    _landing(spark, args).land_all(set(args.topic))


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show the schema and first rows of what would be landed next."""
    rows = Landing(_open_topics(spark, args.topics), _open_lake(spark, args)).preview(
        args.topic
    )
    rows.printSchema()
    rows.show(5, truncate=False)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's complete landing folders to its raw table."""
    loader = RawLoader(_open_lake(spark, args), args.topic)
    loader.load()
    _show_latest(loader.status(), "landing_date")


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw copy of one platform table."""
    take_snapshot(_database(spark, args), args.table, _open_lake(spark, args).raw)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of a raw event table without its repeated deliveries."""
    events = Tables(spark, args.data).read(args.table)
    compact(events, EVENT_TIME_COLUMNS[args.table], Folder(spark, args.target))


def _staging(spark: SparkSession, args: Namespace) -> None:
    """Bring the staging tables up to date with the raw layer."""
    update_staging(_open_lake(spark, args), args.full)


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Bring the star schema up to date with staging."""
    totals = update_marts(_open_lake(spark, args), args.full)
    if args.totals:
        _show_latest(totals, "date_key")


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Log how the database differs from the lake's snapshots; run it before they are replaced."""
    lake = _open_lake(spark, args)
    logged = log_changes(
        ParquetDatabase(lake.raw), _database(spark, args), lake.change_log
    )
    logged.groupBy("table_name", "change").count().show()


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the personal data of deleted accounts from raw and staged events and both facts."""
    lake = _open_lake(spark, args)
    for topic, name in RAW_TABLES.items():
        if lake.raw.has_history(name):
            logging.warning(
                "%s: the lake copies its history in; the original is not cleaned", name
            )
            RawLoader(lake, topic).copy_in()
    accounts = find_deleted_accounts(lake.raw, _database(spark, args))
    _show_latest(erase_accounts(lake.raw, accounts), "date_key")
    staging = Staging(lake.raw, lake.staging)
    marts = Marts(lake.marts)
    _show_latest(erase_from_warehouse(staging, marts, accounts), "date_key")


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace all snapshots, their staging tables and the dimensions."""
    reload_database(_database(spark, args), _open_lake(spark, args))


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Give the stored facts the courses and categories of the latest snapshots."""
    lake = _open_lake(spark, args)
    restate(Marts(lake.marts), lake.raw)


def _institutions(spark: SparkSession, args: Namespace) -> None:
    """Report learning and spending per institution from the lake's star schema."""
    _output_result(build_institution_report(Marts(_open_lake(spark, args).marts)), args)


def _flow(spark: SparkSession, args: Namespace) -> None:
    """Run the gate, the router, both dashboards and both alerts."""
    run_live_flow(
        stream_posts(Tables(spark, args.data)),
        _read_token(args),
        _open_topics(spark, args.to),
        _database(spark, args),
        Folder(spark, args.state),
        rule=AlertRule(args.threshold),
        notify=args.notifier,
        interval=_get_trigger(args),
        alert_interval=_get_alert_trigger(args),
    )


def _gate(spark: SparkSession, args: Namespace) -> None:
    """Pass the webhook posts on to the source topic; learning posts need the shared token."""
    target = _open_topics(spark, args.to)
    state = Folder(spark, args.state)
    await_queries(
        start_webhook_ingest(
            Tables(spark, args.data),
            _read_token(args),
            target,
            state,
            _get_trigger(args),
        )
    )


def _route(spark: SparkSession, args: Namespace) -> None:
    """Spread the source topic over the learning, payment and error topics."""
    messages = _open_topics(spark, args.topics).stream(SOURCE_TOPIC, {})
    target = _open_topics(spark, args.to)
    state = Folder(spark, args.state)
    await_queries(start_router(messages, target, state, _get_trigger(args)))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Send the recoverable events of the error topic on to their topics."""
    topics = _open_topics(spark, args.topics)
    await_queries(start_replay(topics, topics, Folder(spark, args.state)))


def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep a topic's dashboard current and watch it for bursts."""
    queries = start_live(
        args.topic,
        _open_topics(spark, args.topics, args.max_bytes_per_trigger),
        _database(spark, args),
        Folder(spark, args.state),
        start=_read_start_offsets(spark, args),
        rule=AlertRule(args.threshold),
        notify=args.notifier,
        interval=_get_trigger(args),
        alert_interval=_get_alert_trigger(args),
        keep_history=args.keep_history,
    )
    await_queries(*queries)


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Watch a topic for bursts, without its dashboard."""
    rule = AlertRule(args.threshold)
    alert = create_alert(args.topic, Folder(spark, args.state), rule, args.notifier)
    source = _open_topics(spark, args.topics, args.max_bytes_per_trigger)
    await_queries(
        alert.start(source, _read_start_offsets(spark, args), _get_alert_trigger(args))
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the highest figures that a topic's dashboard serves right now."""
    metrics = create_dashboard(
        args.topic, _database(spark, args), Folder(spark, args.state)
    ).metrics()
    metrics.orderBy("score", ascending=False).show(truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs that follow the raw tables."""
    job = TABLE_STREAMS[args.job](
        Tables(spark, args.data), Folder(spark, args.state) / args.job
    )
    await_queries(*job.start(_get_trigger(args)))
    job.read().show(truncate=60)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one report, audit, model or other query."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _read_token(args: Namespace) -> str:
    return args.token_file.read_text().rstrip("\n")


def _get_trigger(args: Namespace) -> str:
    return CATCH_UP if args.once else args.interval


def _get_alert_trigger(args: Namespace) -> str:
    return CATCH_UP if args.once else args.alert_interval


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(Folder(spark, args.lake))


def _landing(spark: SparkSession, args: Namespace) -> Landing:
    lake = _open_lake(spark, args)
    if args.offsets:
        lake.offsets.adopt(spark.read.parquet(args.offsets))
    return Landing(_open_topics(spark, args.topics), lake, args.records_per_file)


def _read_start_offsets(spark: SparkSession, args: Namespace) -> Offsets:
    return (
        collect_offsets_by_topic(spark.read.parquet(args.offsets))[args.topic]
        if args.offsets
        else {}
    )


def _open_topics(
    spark: SparkSession, place: str, max_bytes: str | None = None
) -> Topics:
    if place.endswith(".toml"):
        return KafkaTopics(spark, **tomllib.loads(Path(place).read_text()))
    limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return ParquetTopics(Folder(spark, place), options=limit)


def _database(spark: SparkSession, args: Namespace) -> Database:
    if args.database.endswith(".toml"):
        return JdbcDatabase(spark, **tomllib.loads(Path(args.database).read_text()))
    return ParquetDatabase(Tables(spark, args.database))


def _show_latest(rows: DataFrame, day: str) -> None:
    rows.orderBy(day, ascending=False).show(truncate=False)
