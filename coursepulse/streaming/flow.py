"""End-to-end streaming pipeline, from webhook posts to both dashboards and both alerts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import SOURCE_TOPIC
from coursepulse.plans.alert_rule import AlertRule
from coursepulse.plans.ingest.gate import DEMO_TOKEN, authenticate_posts
from coursepulse.plans.ingest.routing import route
from coursepulse.sources.database import Database, ParquetDatabase
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import Tables
from coursepulse.sources.topics import ParquetTopics, Topics, stream_posts
from coursepulse.streaming.alerts import ALERT_INTERVAL, Notifier, log_message
from coursepulse.streaming.live import (
    DASHBOARDS,
    create_alert,
    create_dashboard,
    start_live,
)
from coursepulse.streaming.running import (
    CATCH_UP,
    TRIGGER_INTERVAL,
    start_query,
    await_queries,
)


def run_live_flow(
    posts: DataFrame,
    token: str,
    topics: Topics,
    database: Database,
    folder: Folder,
    *,
    rule: AlertRule = AlertRule(),
    notify: Notifier = log_message,
    interval: str = TRIGGER_INTERVAL,
    alert_interval: str = ALERT_INTERVAL,
) -> None:
    """Run authentication, routing and the four consumers of `topics` until they are stopped.

    Each query has its own checkpoint under `folder`, and if one fails, all are stopped. In catch-up
    mode, each stage finishes before the next starts. Rejected posts are dropped.
    """
    source = ParquetTopics(folder / "source_topic")
    options = dict(
        rule=rule, notify=notify, interval=interval, alert_interval=alert_interval
    )
    queries: list[StreamingQuery] = []

    def add_stage(query: StreamingQuery) -> None:
        queries.append(query)
        if interval == CATCH_UP:
            await_queries(query)

    try:
        authenticated = authenticate_posts(posts, token).where(
            F.col("topic") == SOURCE_TOPIC
        )
        add_stage(start_query(source.writer(authenticated), folder / "gate", interval))
        routed = route(source.stream(SOURCE_TOPIC, {}), mend_all_learning=True)
        add_stage(start_query(topics.writer(routed), folder / "router", interval))
        for topic in DASHBOARDS:
            queries.extend(start_live(topic, topics, database, folder, **options))
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()


def read_served_metrics(database: Database, folder: Folder) -> DataFrame:
    """Return each topic's alert windows and main total, with their `as_of` timestamps."""
    metric_dfs = []
    for topic in DASHBOARDS:
        totals = create_dashboard(topic, database, folder).served["totals"].read()
        main_total = totals.where(
            "metric in ('events_total', 'revenue') and as_of is not null"
        )
        alerts = create_alert(topic, folder).alerts.read()
        metric_dfs += [
            main_total.select(F.lit(topic).alias("topic"), "metric", "as_of", "score"),
            alerts.select(F.lit(topic), F.lit("alert"), "window_end", "event_count"),
        ]
    return reduce(DataFrame.union, metric_dfs)


def live_flow_run(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Stream all webhook posts through the pipeline and return its alerts and main totals."""
    tables = Tables(spark, data_dir)
    scratch_folder = create_scratch_folder(spark, "flow")
    topics = ParquetTopics(scratch_folder / "topics")
    database = ParquetDatabase(tables)
    catch_up_options = {"interval": CATCH_UP, "alert_interval": CATCH_UP}
    run_live_flow(
        stream_posts(tables),
        token,
        topics,
        database,
        scratch_folder,
        **catch_up_options,
    )
    return read_served_metrics(database, scratch_folder)
