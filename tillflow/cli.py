"""Run streaming jobs, table loads, reports and predefined queries."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import serving
from tillflow.functions.times import BUSINESS_ZONE
from tillflow.maintenance import history
from tillflow.maintenance.compaction import TARGET_FILE_BYTES, compact
from tillflow.maintenance.quarantine import reprocess_quarantined_messages
from tillflow.maintenance.revenue import (
    backfill_windows,
    merge_daily_load,
    deduplicate_resent_sales,
    repair_windows,
    roll_up_daily_sales,
)
from tillflow.maintenance.stock import upsert_stock_readings, write_stock_snapshots
from tillflow.operators.events import encode_events
from tillflow.plans.registry import discover_queries
from tillflow.session import build_session
from tillflow.sources.dataset import Dataset
from tillflow.sources.files import EARLIEST, LATEST
from tillflow.sources.lake import Lake
from tillflow.sources.layouts import LAYOUTS
from tillflow.sources.tables import TableError
from tillflow.sources.topic import FileTopic, KafkaTopic, Topic
from tillflow.streaming import alerts, audience, dashboard, ingest, revenue
from tillflow.streaming.job import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    StreamJob,
    run_concurrently,
)


class _CommandContext:
    """The Spark session, parsed options and configured data sources for one CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def needed(self, option: str):
        value = getattr(self.options, option)
        if value is None:
            raise SystemExit(f"this command needs --{option.replace('_', '-')}")
        return value

    def given(self, *options: str) -> dict:
        """Return the requested options as kwargs, omitting unset ones so that library defaults apply."""
        return {
            name: value
            for name in options
            if (value := getattr(self.options, name)) is not None
        }

    @property
    def topic(self) -> Topic:
        return self._topic(
            self.needed("topic"),
            self.options.topic_format,
            dict(self.options.topic_option),
        )

    @property
    def outbound(self) -> Topic:
        return self._topic(
            self.needed("forward_to"),
            self.options.forward_format,
            dict(self.options.forward_option),
        )

    @property
    def lake(self) -> Lake:
        return Lake(
            self.spark,
            self.options.lake,
            self.options.table_format,
            not self.options.append_only,
        )

    @property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.needed("data"))

    def _topic(self, location: str, format: str, options: dict[str, str]) -> Topic:
        if format == "kafka":
            return KafkaTopic(
                self.spark, location, self.needed("kafka_servers"), options
            )
        return FileTopic(self.spark, location, format, options)


_JOBS: dict[str, Callable[[_CommandContext], StreamJob]] = {
    "revenue": lambda ctx: revenue.revenue_job(
        ctx.topic, ctx.lake, **ctx.given("size", "lateness")
    ),
    "alerts": lambda ctx: alerts.alert_job(
        ctx.topic, ctx.lake, **ctx.given("low_stock_below", "high_ticket_above")
    ),
    "archive": lambda ctx: ingest.archive_job(ctx.topic, ctx.lake),
    "stock-levels": lambda ctx: ingest.stock_level_job(ctx.topic, ctx.lake),
    "validation": lambda ctx: ingest.validation_job(ctx.topic, ctx.lake),
    "update-feed": lambda ctx: dashboard.update_feed_job(
        ctx.topic, ctx.lake, ctx.outbound if ctx.options.forward_to else None
    ),
    "dashboard-push": lambda ctx: dashboard.push_job(ctx.topic, ctx.lake, ctx.outbound),
    "sliding-revenue": lambda ctx: revenue.sliding_revenue_job(
        ctx.topic, ctx.lake, **ctx.given("size", "slide", "lateness")
    ),
    "deduplicated-revenue": lambda ctx: revenue.deduplicated_revenue_job(
        ctx.topic, ctx.lake
    ),
    "regional-hours": lambda ctx: revenue.regional_hours_job(ctx.topic, ctx.lake),
    "regional-days": lambda ctx: revenue.regional_days_job(ctx.topic, ctx.lake),
    "leaderboard": lambda ctx: revenue.leaderboard_job(ctx.topic, ctx.lake),
    "category-revenue": lambda ctx: revenue.category_revenue_job(
        ctx.topic, ctx.lake, ctx.data.catalog
    ),
    "stock-transitions": lambda ctx: alerts.stock_transition_job(ctx.topic, ctx.lake),
    "purchase-velocity": lambda ctx: alerts.purchase_velocity_job(ctx.topic, ctx.lake),
    "platform-silence": lambda ctx: alerts.platform_silence_job(ctx.topic, ctx.lake),
    "sale-scores": lambda ctx: alerts.sale_scoring_job(ctx.topic, ctx.lake),
    "live-audience": lambda ctx: audience.live_audience_job(ctx.topic, ctx.lake),
    "visits": lambda ctx: audience.visit_job(ctx.data.views, ctx.lake),
    "view-outcomes": lambda ctx: audience.view_outcome_job(
        ctx.data.views, ctx.data.sales, ctx.lake
    ),
}

_LOADS: dict[str, Callable[[_CommandContext], object]] = {
    "backfill": lambda ctx: backfill_windows(
        ctx.lake, ctx.data.sales.read(), **ctx.given("before")
    ),
    "remove-resends": lambda ctx: deduplicate_resent_sales(
        ctx.lake, ctx.topic.read(), ctx.needed("first")
    ),
    "recover": lambda ctx: reprocess_quarantined_messages(ctx.lake),
    "clean-sales": lambda ctx: history.rebuild_clean_sales(
        ctx.lake, ctx.data.sales.read(), ctx.data.catalog.read()
    ),
    "profiles": lambda ctx: history.rebuild_customer_profiles(
        ctx.lake, ctx.data.views.read(), ctx.data.sales.read()
    ),
    "repair": lambda ctx: repair_windows(ctx.lake, ctx.data.sales.read()),
    "daily-rollup": lambda ctx: roll_up_daily_sales(ctx.lake, ctx.options.zone),
    "daily-merge": lambda ctx: merge_daily_load(
        ctx.lake, ctx.data.sales.read(), ctx.needed("number"), ctx.options.zone
    ),
    "stock-levels": lambda ctx: upsert_stock_readings(ctx.lake, ctx.data.stock.read()),
    "stock-snapshots": lambda ctx: write_stock_snapshots(
        ctx.lake, ctx.data.stock.read(), ctx.needed("first"), ctx.needed("last")
    ),
    "history": lambda ctx: history.write_event_history(ctx.lake, ctx.data.history()),
    "categories": lambda ctx: history.rebuild_category_history(
        ctx.lake, ctx.data.views.read(), ctx.data.stock.read(), ctx.data.sales.read()
    ),
    "audience-sketches": lambda ctx: history.write_audience_sketches(
        ctx.lake, ctx.data.views.read()
    ),
    "sale-norms": lambda ctx: history.rebuild_sale_norms(
        ctx.lake, ctx.data.sales.read()
    ),
}

_REPORTS: dict[str, Callable[[_CommandContext], DataFrame]] = {
    "platforms": lambda ctx: serving.platform_report(ctx.lake),
    "products": lambda ctx: serving.product_report(ctx.lake, ctx.options.limit),
    "alerts": lambda ctx: serving.alert_report(ctx.lake, *ctx.needed("dates")),
    "overview": lambda ctx: serving.platform_overview(ctx.lake),
    "tables": lambda ctx: serving.count_table_rows(ctx.lake),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, {"spark.log.level": options.log_level}
    )
    try:
        options.run(_CommandContext(spark, options))
    except TableError as error:
        raise SystemExit(str(error)) from error


def _stream(ctx: _CommandContext) -> None:
    """Run one or more streaming jobs."""
    run_concurrently(
        [_JOBS[name](ctx) for name in ctx.options.jobs],
        ctx.options.trigger,
        ctx.options.start,
    )


def _refresh(ctx: _CommandContext) -> None:
    """Refresh all five serving tables from the topic."""
    dashboard.refresh_serving_tables(ctx.topic, ctx.lake, ctx.options.zone)


def _load(ctx: _CommandContext) -> None:
    """Run a batch job that loads or repairs a table."""
    _LOADS[ctx.options.name](ctx)


def _compact(ctx: _CommandContext) -> None:
    """Compact a table's small files."""
    compact(ctx.lake.table(ctx.options.table), ctx.options.target_bytes)


def _publish(ctx: _CommandContext) -> None:
    """Publish the event history to a topic in arrival order."""
    ctx.topic.publish(encode_events(ctx.data.history(), in_order=True))


def _report(ctx: _CommandContext) -> None:
    """Print a report from the stored tables as JSON lines."""
    json_df = _REPORTS[ctx.options.name](ctx).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )
    for (line,) in json_df.toLocalIterator():
        print(line)


def _read(ctx: _CommandContext) -> None:
    """Read a stored table, optionally at an earlier version or for a date range."""
    if ctx.options.dates:
        _write_or_show(ctx, ctx.lake.read_dates(ctx.options.table, *ctx.options.dates))
    else:
        _write_or_show(ctx, ctx.lake.read(ctx.options.table, ctx.options.version))


def _query(ctx: _CommandContext) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(
        ctx, discover_queries()[ctx.options.name](ctx.spark, ctx.needed("data"))
    )


def _write_or_show(ctx: _CommandContext, df: DataFrame) -> None:
    if ctx.options.output:
        df.write.parquet(ctx.options.output)
    else:
        df.show(truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parser() -> argparse.ArgumentParser:
    topic, lake, data, zone, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    topic.add_argument("--topic", help="the topic's path, or its name in Kafka")
    topic.add_argument(
        "--topic-format",
        default="parquet",
        help="kafka, text or a table format (default: parquet)",
    )
    topic.add_argument("--kafka-servers", metavar="HOST:PORT,...")
    topic.add_argument(
        "--topic-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    lake.add_argument(
        "--lake", required=True, help="the root of the tables and checkpoints"
    )
    lake.add_argument(
        "--table-format", default="parquet", help="parquet (default), orc or delta"
    )
    lake.add_argument(
        "--append-only",
        action="store_true",
        help="leave new streamed tables to Spark's file sink",
    )
    data.add_argument(
        "--data", help="the folder with the event history and the product catalog"
    )
    zone.add_argument(
        "--zone",
        default=BUSINESS_ZONE,
        help=f"the zone of calendar days (default: {BUSINESS_ZONE})",
    )
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )

    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--log-level", default="WARN", help="how much Spark logs (default: WARN)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[_CommandContext], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def build_choice_kwargs(choices, metavar: str) -> dict:
        return {
            "choices": sorted(choices),
            "metavar": metavar,
            "help": "one of: %(choices)s",
        }

    stream = add_command("stream", _stream, topic, lake, data)
    stream.add_argument("jobs", nargs="+", **build_choice_kwargs(_JOBS, "JOB"))
    stream.add_argument(
        "--trigger",
        help=f"a pause or {AVAILABLE_NOW}; default: {DEFAULT_TRIGGER}; alerts: no pause",
    )
    stream.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        help=f"default: {EARLIEST}; alerts: {LATEST}",
    )
    stream.add_argument(
        "--size",
        help="revenue, sliding-revenue: the length of a window, such as '5 minutes'",
    )
    stream.add_argument(
        "--lateness",
        help="revenue, sliding-revenue: how long a window waits for late sales",
    )
    stream.add_argument(
        "--slide", help="sliding-revenue: the time between the starts of two windows"
    )
    stream.add_argument(
        "--low-stock-below",
        type=int,
        metavar="UNITS",
        help="alerts: the stock threshold",
    )
    stream.add_argument(
        "--high-ticket-above",
        type=float,
        metavar="TOTAL",
        help="alerts: the sale threshold",
    )
    stream.add_argument(
        "--forward-to",
        help="update-feed, dashboard-push: the path or name of the outbound topic",
    )
    stream.add_argument(
        "--forward-format", default="parquet", help="its format, as for --topic-format"
    )
    stream.add_argument(
        "--forward-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )

    add_command("refresh", _refresh, topic, lake, zone)

    load = add_command("load", _load, lake, data, topic, zone)
    load.add_argument("name", **build_choice_kwargs(_LOADS, "LOAD"))
    load.add_argument("--number", type=int, help="daily-merge: the number of this load")
    load.add_argument(
        "--first",
        type=date.fromisoformat,
        help="stock-snapshots, remove-resends: the first date",
    )
    load.add_argument(
        "--before",
        type=date.fromisoformat,
        help="backfill: rebuild all dates before this one",
    )
    load.add_argument(
        "--last", type=date.fromisoformat, help="stock-snapshots: the last date"
    )

    compaction = add_command("compact", _compact, lake)
    compaction.add_argument("table", **build_choice_kwargs(LAYOUTS, "TABLE"))
    compaction.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    add_command("publish", _publish, topic, data)

    report = add_command("report", _report, lake)
    report.add_argument("name", **build_choice_kwargs(_REPORTS, "REPORT"))
    report.add_argument(
        "--limit", type=int, default=10, help="products: how many (default: 10)"
    )
    report.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="alerts: the days",
    )

    read = add_command("read", _read, lake, output)
    read.add_argument("table", **build_choice_kwargs(LAYOUTS, "TABLE"))
    version_or_dates = read.add_mutually_exclusive_group()
    version_or_dates.add_argument("--version", type=int)
    version_or_dates.add_argument(
        "--dates", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST")
    )

    query = add_command("query", _query, data, output)
    query.add_argument("name", **build_choice_kwargs(discover_queries(), "QUERY"))
    return parser
