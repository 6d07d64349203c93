"""The command line: one command for each job that a scheduler or an analyst starts."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse.jobs import (
    bronze,
    chain,
    dimensions,
    export,
    health,
    loyalty,
    marts,
    silver,
    upkeep,
)
from tillhouse.jobs.acceptance import run_acceptance_checks
from tillhouse.jobs.segmentation import PROFILE_TABLE, SegmentationJob
from tillhouse.lakehouse import Lakehouse
from tillhouse.ml import datasets, segments
from tillhouse.plans.catalogue import PLANS
from tillhouse.schemas import DIMENSIONS, StoreFormats
from tillhouse.session import build_session
from tillhouse.sources.csv_files import HOUR_FORMAT
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming import runner
from tillhouse.streaming.cancels import CancelMatcher
from tillhouse.streaming.closing import HourlyWindowAggregator
from tillhouse.streaming.dedup import Deduplicator
from tillhouse.streaming.hourly import HourlyRevenue
from tillhouse.streaming.ingest import BronzeIngest
from tillhouse.streaming.silver import (
    DailyRevenueUpsert,
    StreamingPipeline,
    SilverUpsert,
)

_LOYALTY_MODEL_PATH = "models/loyalty"

# The positional arguments that commands share.
_ARGUMENTS = {
    "landing": {"help": "the folder in which the CSV files arrive"},
    "dimension_landing": {
        "help": "the folder of stores.csv, categories.csv and products.csv"
    },
    "inbox": {"help": "the folder in which the Parquet files arrive"},
    "target": {"help": "the folder to export into"},
    "scenarios": {"help": "Parquet rows with the four store features"},
    "statement": {
        "help": "may name sales_bronze, sales_silver, <layer>_history and dimensions"
    },
    "day": {"type": date.fromisoformat, "help": "such as 2026-09-05"},
    "layer": {"choices": ("bronze", "silver")},
    "job": {"choices": ("dedup", "hourly", "closing", "silver", "cancels", "mart")},
    "name": {
        "choices": PLANS,
        "metavar": "name",
        "help": "as the reports command lists it",
    },
}


def load_dimensions(house: Lakehouse, args: Namespace) -> object:
    """Replace the store, category and product tables by their exported CSV files."""
    return dimensions.load_dimensions(house, args.landing)


def preview_dimensions(house: Lakehouse, args: Namespace) -> object:
    """Show what loading an export would change in the dimensions, and the revenue behind it."""
    current = {name: house.dimension(name) for name in DIMENSIONS}
    return dimensions.preview_load(current, house.silver.read(), args.landing)


def load_hour(house: Lakehouse, args: Namespace) -> object:
    """Load one hourly till file into bronze, replacing that hour."""
    return f"{bronze.load_hour(house.bronze, args.landing, args.hour, args.strict)} rows stored"


def backfill(house: Lakehouse, args: Namespace) -> object:
    """Load every hour of a period that is not loaded yet."""
    return f"{len(bronze.backfill(house.bronze, args.landing, args.first, args.last))} hours loaded"


def reload(house: Lakehouse, args: Namespace) -> object:
    """Replace the hours whose files were sent again."""
    return (
        f"{len(bronze.reload_redelivered(house.bronze, args.landing))} hours reloaded"
    )


def rollback(house: Lakehouse, args: Namespace) -> object:
    """Make an earlier version of bronze current again."""
    return f"{house.bronze.rollback(args.version).rows} rows stored"


def merge(house: Lakehouse, args: Namespace) -> object:
    """Merge the newly loaded hours into silver."""
    return (
        "\n".join(map(str, silver.merge_new_loads(house, args.all)))
        or "nothing new to merge"
    )


def rebuild(house: Lakehouse, args: Namespace) -> object:
    """Recompute silver from bronze, so that corrected files take effect."""
    return f"{silver.rebuild_from_bronze(house).rows} rows stored"


def check(house: Lakehouse, args: Namespace) -> object:
    """Run the acceptance checks on silver, and fail if it breaks one."""
    return run_acceptance_checks(house.silver.read()).asDict()


def compact(house: Lakehouse, args: Namespace) -> object:
    """Rewrite silver's finished days as few files in id order."""
    return f"{len(upkeep.compact(house.silver, args.before))} days compacted"


def publish(house: Lakehouse, args: Namespace) -> object:
    """Compute marts from silver and replace their rows in the reporting database."""
    version = house.silver.snapshot().version
    return {
        name: marts.publish_mart(house, name, version)
        for name in args.mart or marts.MARTS
    }


def reconcile(house: Lakehouse, args: Namespace) -> object:
    """Publish all marts from one version of silver, and show whether their figures agree."""
    return marts.publish_and_reconcile(house)[1]


def refresh(house: Lakehouse, args: Namespace) -> object:
    """Restate only the days of the daily revenue mart whose silver rows changed."""
    return marts.refresh_daily_revenue(house, house.store_list())


def run_chain(house: Lakehouse, args: Namespace) -> object:
    """Go all the way from CSV files to the published daily revenue."""
    return f"{chain.run_revenue_pipeline(house, args.dimension_landing, args.landing)} rows published"


def export_days(house: Lakehouse, args: Namespace) -> object:
    """Write the hourly files out again as one CSV folder per day."""
    return export.export_days(house.spark, args.landing, args.target)


def segment(house: Lakehouse, args: Namespace) -> object:
    """Retrain the store segments, save the model and publish the results."""
    features = datasets.store_features(house.silver.read(), house.store_list())
    job = SegmentationJob(house, StoreFormats(*args.formats))
    job.run(segments.standardize(features), args.model_date, args.k)
    return house.reporting.read(PROFILE_TABLE).orderBy("segment")


def restore_segments(house: Lakehouse, args: Namespace) -> object:
    """Publish the segments that an earlier date's model gives the stores as they trade now."""
    features = datasets.store_features(house.silver.read(), house.store_list())
    SegmentationJob(house, StoreFormats(*args.formats)).roll_back(
        features, args.model_date
    )
    return house.reporting.read(PROFILE_TABLE).orderBy("segment")


def train_loyalty(house: Lakehouse, args: Namespace) -> object:
    """Train the loyalty model on a day's receipts and save it."""
    receipts = datasets.receipts(house.silver.read(), house.store_list())
    if (
        loyalty.train_and_save(receipts, args.day, house.path(_LOYALTY_MODEL_PATH))
        is None
    ):
        raise SystemExit(f"the receipts of {args.day} do not hold both labels")
    return f"saved at {house.path(_LOYALTY_MODEL_PATH)}"


def score_loyalty(house: Lakehouse, args: Namespace) -> object:
    """Score a day's receipts with the saved loyalty model."""
    of_day = house.silver.read().filter(col("event_date") == args.day)
    return loyalty.score(
        datasets.receipts(of_day, house.store_list()), house.path(_LOYALTY_MODEL_PATH)
    )


def place_stores(house: Lakehouse, args: Namespace) -> object:
    """Place stores that might open into the segments of the newest model."""
    return SegmentationJob(house).place(house.spark.read.parquet(args.scenarios))


def stream_files(house: Lakehouse, args: Namespace) -> None:
    """Load till files into bronze as they land, or take them on to silver and the mart."""
    job = StreamingPipeline(house) if args.to_mart else BronzeIngest(house)
    lines = runner.till_line_stream(house.spark, args.landing, args.max_files)
    runner.follow(lines, job, house.path("progress/files"), args.interval)


def stream_feed(house: Lakehouse, args: Namespace) -> None:
    """Run a streaming job over typed till rows that arrive as Parquet files."""
    feed = runner.feed_stream(house.spark, args.inbox, args.max_files)
    stores = house.store_list()
    progress = house.path(f"progress/{args.job}")
    handlers = {
        "dedup": Deduplicator(house, remember_all=args.remember_all),
        "closing": HourlyWindowAggregator(house, stores),
        "hourly": HourlyRevenue(house, stores),
        "silver": SilverUpsert(house, stores),
        "cancels": CancelMatcher(house, stores),
        "mart": DailyRevenueUpsert(house, stores),
    }
    job = handlers[args.job]
    runner.follow(feed.select(*job.columns), job, progress, args.interval)


def read(house: Lakehouse, args: Namespace) -> object:
    """Read a layer as it is now, or as it was at an earlier version."""
    return _get_layer(house, args).read(args.version)


def history(house: Lakehouse, args: Namespace) -> object:
    """List a layer's commits."""
    return _get_layer(house, args).history().orderBy(desc("version"))


def partitions(house: Lakehouse, args: Namespace) -> object:
    """List a layer's partitions with their rows, files and bytes."""
    table = _get_layer(house, args)
    return table.partitions().orderBy(desc(table.partition_by))


def unused(house: Lakehouse, args: Namespace) -> object:
    """List a layer's data folders that its last versions no longer read."""
    return "\n".join(_get_layer(house, args).unused_folders(args.keep_versions))


def health_check(house: Lakehouse, args: Namespace) -> object:
    """Count bronze into the journal, and try out the Python workers and the database."""
    health.record_run(house, house.bronze.read())
    health.publish_worker_stats(house, house.bronze.read()).show()
    return health.read_run_log(house).orderBy(desc("run_no"))


def sql(house: Lakehouse, args: Namespace) -> object:
    """Run Spark SQL over the layers, their histories and the dimensions."""
    house.register_tables()
    house.register_views()
    return house.spark.sql(args.statement)


def report(house: Lakehouse, args: Namespace) -> object:
    """Run one of the ready-made reports."""
    plan = PLANS[args.name]
    if args.day is None:
        return plan(house.spark, house.root)
    if "day" not in inspect.signature(plan).parameters:
        raise SystemExit(f"the report {args.name} takes no --day")
    return plan(house.spark, house.root, day=args.day)


def reports(house: Lakehouse, args: Namespace) -> object:
    """List the ready-made reports."""
    return "\n".join(f"{name}: {plan.__doc__}" for name, plan in PLANS.items())


def build_parser() -> ArgumentParser:
    """The parser; a command is named after its function and described by its docstring."""
    parser = ArgumentParser(
        prog="tillhouse", description="Point-of-sale lakehouse jobs."
    )
    parser.add_argument("--root", required=True, help="the folder of the lakehouse")
    parser.add_argument(
        "--output", help="write a table result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="else print so many of its rows"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable, *positional: str) -> Callable:
        name = function.__name__.replace("_", "-")
        about = function.__doc__
        subparser = commands.add_parser(name, help=about, description=about)
        subparser.set_defaults(command=function)
        for argument in positional:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser.add_argument

    command(load_dimensions, "landing")
    command(preview_dimensions, "landing")
    option = command(load_hour, "landing")
    option("hour", type=_hour, help="such as 2026-09-04T14")
    option("--strict", action="store_true", help="fail at a negative price")
    option = command(backfill, "landing")
    option("--first", type=_hour, default=datetime.min, help="the first hour to load")
    option("--last", type=_hour, default=datetime.max, help="the last hour to load")
    command(reload, "landing")
    command(rollback)("version", type=int)
    command(merge)(
        "--all", action="store_true", help="offer all hours again, not only new ones"
    )
    command(rebuild)
    command(check)
    command(compact)(
        "--before", type=date.fromisoformat, default=date.max, help="first open day"
    )
    command(publish)(
        "--mart", action="append", choices=marts.MARTS, help="default: all of them"
    )
    command(reconcile)
    command(refresh)
    command(run_chain, "dimension_landing", "landing")
    command(export_days, "landing", "target")
    of_training = command(segment)
    of_restoring = command(restore_segments)
    of_training(
        "--k",
        type=int,
        default=segments.DEFAULT_SEGMENTS,
        help="the number of segments",
    )
    for option in (of_training, of_restoring):
        option("--model-date", type=date.fromisoformat, required=True)
        option(
            "--formats",
            nargs=3,
            default=(),
            metavar=StoreFormats._fields,
            help="their names",
        )
    command(train_loyalty, "day")
    command(score_loyalty, "day")
    command(place_stores, "scenarios")
    of_files = command(stream_files, "landing")
    of_feed = command(stream_feed, "job", "inbox")
    of_files(
        "--to-mart",
        action="store_true",
        help="also merge and restate the daily revenue",
    )
    of_feed("--remember-all", action="store_true", help="dedup: never forget an id")
    for option in (of_files, of_feed):
        option(
            "--interval",
            help='keep running, with a batch every so often, such as "1 minute"',
        )
        option("--max-files", type=int, help="the most files in one batch")
    command(read, "layer")(
        "--version", type=int, help="as the history command lists it"
    )
    command(history, "layer")
    command(partitions, "layer")
    command(unused, "layer")("--keep-versions", type=int, default=100)
    command(health_check)
    command(sql, "statement")
    command(report, "name")(
        "--day", type=date.fromisoformat, help="for reports that take a day"
    )
    command(reports)
    return parser


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and print or write its result."""
    result = args.command(Lakehouse(spark, args.root), args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=60)
    elif result is not None:
        print(result)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with build_session(f"tillhouse {args.command.__name__}") as spark:
        execute(spark, args)


def _hour(text: str) -> datetime:
    return datetime.strptime(text, HOUR_FORMAT)


def _get_layer(house: Lakehouse, args: Namespace) -> VersionedTable:
    return getattr(house, args.layer)
