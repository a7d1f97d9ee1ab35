"""Customer lifetime value from transaction lines: batch jobs, streams and predefined queries."""

import inspect
import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworth.jobs.descriptive import run_descriptive_job
from tillworth.jobs.forecast import forecast
from tillworth.jobs.history import PurchaseHistory
from tillworth.jobs.ingest import ExportStore
from tillworth.jobs.predictive import run_predictive_job
from tillworth.jobs.probabilistic import run_probabilistic_job
from tillworth.jobs.rescoring import run_rescoring_job
from tillworth.jobs.retraining import ModelRegistry
from tillworth.jobs.scoring import store_scores, store_training_snapshots
from tillworth.jobs.summary import SummaryStore
from tillworth.jobs.tuning import run_tuning_job
from tillworth.models.ensembles import score_households
from tillworth.models.selection import DEPTHS, TREE_COUNTS
from tillworth.operators.features import build_scoring_features
from tillworth.operators.periods import training_cutoffs
from tillworth.plans import (
    descriptive,
    estimates,
    features,
    learning,
    maintenance,
    probabilistic,
    scoring,
    streams,
)
from tillworth.session import build_session
from tillworth.settings import (
    CampaignSettings,
    FormulaSettings,
    LearningSettings,
    ProbabilisticSettings,
)
from tillworth.sources.csv_lines import CsvFormat
from tillworth.sources.exports import read_export_files
from tillworth.sources.outputs import write_outputs
from tillworth.sources.tables import StoredTable
from tillworth.sources.warehouse import read_lines, read_table
from tillworth.streaming.customer_summary import CustomerSummaryStream
from tillworth.streaming.forecast_tracking import ForecastTrackingStream
from tillworth.streaming.ingest import CsvIngestStream, ExportFileStream
from tillworth.streaming.lapse_alerts import LapseAlertStream
from tillworth.streaming.monthly_sales import MonthlySalesStream
from tillworth.streaming.rfm_scores import RfmScoreStream
from tillworth.streaming.trailing_activity import TrailingActivityStream

logger = logging.getLogger(__name__)

_QUERY_MODULES = (
    descriptive,
    probabilistic,
    features,
    learning,
    scoring,
    maintenance,
    streams,
    estimates,
)
QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "export-files": ExportFileStream,
    "export-rows": CsvIngestStream,
    "monthly-sales": MonthlySalesStream,
    "customer-summary": CustomerSummaryStream,
    "rfm-scores": RfmScoreStream,
    "trailing-activity": TrailingActivityStream,
    "forecast-tracking": ForecastTrackingStream,
    "lapse-alerts": LapseAlertStream,
}
_FOLDER_HELP = {
    "input": "folder of the files to read",
    "output": "folder whose result tables are written or replaced",
    "warehouse": "folder of the warehouse's Parquet tables",
    "models": "the output folder of a run of predictive",
    "store": "folder in which the job keeps its tables from run to run",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworth").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _descriptive(spark: SparkSession, args: Namespace) -> None:
    """Compute sales and formula-based lifetime value from CSV transactions."""
    run_descriptive_job(spark, args.input, args.output, *_parse_settings(args))


def _probabilistic(spark: SparkSession, args: Namespace) -> None:
    """Fit the purchase and spend models on CSV transactions and estimate CLV per repeat buyer."""
    run_probabilistic_job(spark, args.input, args.output, *_parse_settings(args))


def _predictive(spark: SparkSession, args: Namespace) -> None:
    """Train, validate and explain both boosted-tree models on CSV transactions."""
    run_predictive_job(spark, args.input, args.output, *_parse_settings(args))


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Score the history stored by the restate command with models from the predictive command."""
    history = PurchaseHistory(spark, f"{args.store}/history").read()
    run_rescoring_job(history, args.models, args.output)


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune tree count and depth by cross-validation and write the best models."""
    run_tuning_job(
        read_lines(spark, args.warehouse), args.output, args.trees, args.depths
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new raw exports and quarantine invalid records."""
    store = ExportStore(spark, args.store)
    if args.input:
        store.load(read_export_files(spark, args.input, args.delivery_folders))
    else:
        store.load(read_table(spark, args.warehouse, "export_rows"))
    _compact_if_requested(args, store.tables)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Merge new loads and restated baskets into the stored history and household summary."""
    for store in (
        PurchaseHistory(spark, f"{args.store}/history"),
        SummaryStore(spark, f"{args.store}/summary"),
    ):
        store.append_loads(read_lines(spark, args.warehouse))
        store.restate(read_table(spark, args.warehouse, "restated_lines"))
        _compact_if_requested(args, store.tables)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score every household with both tree ensembles and store the scores by date."""
    trees = _read_model_trees(spark, args)
    store_scores(read_lines(spark, args.warehouse), trees, args.store, args.as_of)


def _snapshots(spark: SparkSession, args: Namespace) -> None:
    """Store snapshots of features and targets at historical cutoffs."""
    lines = read_lines(spark, args.warehouse)
    cutoffs = args.cutoff or training_cutoffs(lines, args.quarters)
    store_training_snapshots(lines, cutoffs, args.store)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain if there are new loads, and promote versions that outperform the serving models."""
    ModelRegistry(spark, args.store).retrain(
        read_lines(spark, args.warehouse), *_parse_settings(args)
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the next 90 days with the serving models promoted by the retrain command."""
    serving_paths = ModelRegistry(spark, args.store).serving_paths()
    predictions = forecast(read_lines(spark, args.warehouse), serving_paths)
    write_outputs(spark, args.output, {"forecast": predictions})


def _fix_forecast(spark: SparkSession, args: Namespace) -> None:
    """Store the spend forecast that the stream forecast-tracking is to follow."""
    trees = _read_model_trees(spark, args)
    households = build_scoring_features(read_lines(spark, args.warehouse), args.cutoff)
    ForecastTrackingStream(spark, args.store).fix_forecast(
        score_households(households, trees)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    extra_args = (
        [args.delivery_folders] if STREAMS[args.name] is ExportFileStream else []
    )
    job = STREAMS[args.name](spark, args.store, *extra_args)
    job.start(
        job.watch(args.input, args.files_per_batch), args.every
    ).awaitTermination()
    _compact_if_requested(args, job.tables)
    job.result().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and show the first rows or save the full result."""
    result = QUERIES[args.name](spark, args.warehouse)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillworth", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, folders: Sequence[str], *settings_classes: type
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, settings=settings_classes)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        for settings_cls in settings_classes:
            _add_settings_arguments(subparser, settings_cls)
        return subparser

    csv_dirs = ("input", "output")
    store_dirs = ("warehouse", "store")
    add_command("descriptive", _descriptive, csv_dirs, FormulaSettings, CsvFormat)
    add_command(
        "probabilistic", _probabilistic, csv_dirs, ProbabilisticSettings, CsvFormat
    )
    add_command(
        "predictive",
        _predictive,
        csv_dirs,
        LearningSettings,
        CampaignSettings,
        CsvFormat,
    )
    add_command("rescore", _rescore, ("models", "store", "output"))

    tune = add_command("tune", _tune, ("warehouse", "output"))
    for flag, defaults in (("--trees", TREE_COUNTS), ("--depths", DEPTHS)):
        tune.add_argument(
            flag, type=int, nargs="+", default=defaults, help=f"default: {defaults}"
        )

    ingest = add_command("ingest", _ingest, ("store",))
    source_group = ingest.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of the export files")
    source_group.add_argument("--warehouse", help="folder with the table export_rows")

    restate = add_command("restate", _restate, store_dirs)

    score = add_command("score", _score, store_dirs)
    score.add_argument(
        "--as-of", type=date.fromisoformat, help="default: the day after the data"
    )

    snapshots = add_command("snapshots", _snapshots, store_dirs)
    snapshots.add_argument(
        "--quarters", type=int, default=4, help="cutoffs, 90 days apart"
    )
    snapshots.add_argument(
        "--cutoff", type=datetime.fromisoformat, nargs="+", help="only these"
    )

    add_command("retrain", _retrain, store_dirs, LearningSettings)
    add_command("forecast", _forecast, (*store_dirs, "output"))

    fix_forecast = add_command("fix-forecast", _fix_forecast, store_dirs)
    fix_forecast.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="default: the end of the data"
    )

    stream = add_command("stream", _stream, ("input", "store"))
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='such as "10 minutes"; default: stop when caught up'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )

    for subparser in (score, fix_forecast):
        subparser.add_argument(
            "--registry", help="the store of retrain; default: supplied trees"
        )
    for subparser in (ingest, stream):
        help_text = "folder levels below the input that name a delivery of export files, not a file"
        subparser.add_argument(
            "--delivery-folders", type=int, default=0, help=help_text
        )
    for subparser in (ingest, restate, stream):
        subparser.add_argument(
            "--compact", action="store_true", help="then compact the tables"
        )

    query = add_command("query", _query, ("warehouse",))
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--save-as", help="a new folder for the result")
    return parser


def _add_settings_arguments(parser: ArgumentParser, settings_cls: type) -> None:
    group = parser.add_argument_group(
        settings_cls.__name__, inspect.getdoc(settings_cls).replace("``", "")
    )
    for field in fields(settings_cls):
        kwargs = (
            {"action": BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        flag = "--" + field.name.replace("_", "-")
        group.add_argument(
            flag, default=field.default, help=f"default: {field.default!r}", **kwargs
        )


def _parse_settings(args: Namespace) -> list:
    """Build the command's settings objects in declaration order."""
    return [
        settings_cls(
            **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
        )
        for settings_cls in args.settings
    ]


def _read_model_trees(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.registry:
        return ModelRegistry(spark, args.registry).serving_trees()
    return read_table(spark, args.warehouse, "model_trees")


def _compact_if_requested(args: Namespace, tables: Sequence[StoredTable]) -> None:
    for table in tables if args.compact else ():
        table.compact()
        for folder in table.obsolete_folders():
            logger.info("no longer needed: %s", folder)
