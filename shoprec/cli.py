"""Run pipeline stages, serve recommendations and print reports from the command line."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoprec import queries
from shoprec.functions.entries import DEFAULT_TOP_K
from shoprec.models.als import AlsSetting
from shoprec.models.minibatch import NetworkSetting
from shoprec.models.store import load_model
from shoprec.operators.split import APPROX_CUTOFF_TOLERANCE
from shoprec.plans import (
    all_stages,
    deliveries,
    export,
    factor_search,
    features,
    load,
    network_fit,
)
from shoprec.plans.serve import Recommender
from shoprec.scaling.scratch import scratch_scope
from shoprec.session import create_session, create_local_df
from shoprec.sources.cache_sinks import CacheSink, ClientCache, SinkUnavailableError
from shoprec.sources.inputs import read_review_lines, stream_review_files
from shoprec.sources.warehouse import MissingTableError, Warehouse
from shoprec.streaming.ingest import ReviewIngest

MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in `shoprec.queries` that return a DataFrame, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.format)


def _create_cache(args: Namespace) -> CacheSink | None:
    return ClientCache.from_url(args.redis) if args.redis else None


def _create_recommender(spark: SparkSession, args: Namespace) -> Recommender:
    return Recommender(_create_warehouse(spark, args), _create_cache(args))


def _als_setting(text: str) -> AlsSetting:
    rank, reg_param = text.split(":")
    return AlsSetting(int(rank), float(reg_param))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 1: load the raw reviews and the product catalog."""
    report = load.run(
        _create_warehouse(spark, args), args.lines, args.catalog, args.strict
    )
    report.histogram.show(MAX_DISPLAY_ROWS)
    return report.summary


def _load_all_fields(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all fields of the raw reviews using an inferred schema."""
    n_reviews = load.load_all_fields(_create_warehouse(spark, args), args.lines)
    return create_local_df(spark, [(n_reviews,)], "n_reviews bigint")


def _features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 2: build vocabularies, profiles, the time-based split and popularity scores."""
    return features.run(
        _create_warehouse(spark, args), args.cut_tolerance, args.resume
    ).summary()


def _factorize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 3: run the ALS grid search and save the best model's recommendations."""
    return factor_search.run(_create_warehouse(spark, args), args.grid)


def _network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 4: train the embedding network."""
    setting = NetworkSetting(epochs=args.epochs)
    return network_fit.run(_create_warehouse(spark, args), setting, args.run_id)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 5: publish the recommendations to the cache."""
    report = export.run(_create_warehouse(spark, args), _create_cache(args))
    return create_local_df(spark, [report], export.REPORT_SCHEMA)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh cached recommendations for the users in a new review batch, without retraining."""
    warehouse = _create_warehouse(spark, args)
    lines = read_review_lines(spark, args.lines)
    history = warehouse.read(load.REVIEWS)
    model = load_model(warehouse, factor_search.BEST_MODEL)
    sink = _create_cache(args) or export.default_cache(warehouse)
    return deliveries.refresh_lists(lines, history, model, sink)


def _all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the five stages in order."""
    inputs = (
        _create_warehouse(spark, args),
        args.lines,
        args.catalog,
        _create_cache(args),
    )
    report = all_stages.run(*inputs, args.grid, NetworkSetting(epochs=args.epochs))
    return create_local_df(spark, [report], export.REPORT_SCHEMA)


def _recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend products for the given users."""
    requests = create_local_df(spark, zip(args.user_id), "user_id string")
    return _create_recommender(spark, args).recommend(requests, args.top_k)


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve recommendations in batch for a table of requests."""
    requests = spark.read.parquet(args.requests)
    return _create_recommender(spark, args).recommend(requests, args.top_k)


def _popular(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend popular products for a cold-start user."""
    return _create_recommender(spark, args).popular(args.top_k)


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show vocabulary sizes, cache keys and which serving sources are available."""
    return _create_recommender(spark, args).status()


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which stage outputs exist and their sizes."""
    return _create_warehouse(spark, args).audit(*all_stages.OUTPUTS)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the review files that have arrived since the last run."""
    return ReviewIngest(spark, args.folder).catch_up(
        stream_review_files(spark, args.lines)
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job or report on a data directory."""
    return discover_queries()[args.name](spark, args.data)


ARGUMENTS = {
    "warehouse": {"help": "folder of the tables that the stages read and write"},
    "lines": {"help": "JSON-lines file, or a folder of them"},
    "catalog": {"help": "Parquet file or folder of products"},
    "user_id": {"nargs": "+"},
    "requests": {"help": "Parquet table with user_id, and optionally top_k"},
    "folder": {"help": "folder for the stream's tables and checkpoint"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "data": {
        "help": "folder of input tables; for reports on runs, a warehouse will do"
    },
    "--format": {"default": "parquet", "help": "table format of the warehouse"},
    "--strict": {
        "action": "store_true",
        "help": "reject reviews that are no complete rating",
    },
    "--cut-tolerance": {
        "type": float,
        "default": APPROX_CUTOFF_TOLERANCE,
        "help": "0 is exact",
    },
    "--resume": {"action": "store_true", "help": "finish a stopped build"},
    "--grid": {
        "nargs": "+",
        "type": _als_setting,
        "default": factor_search.GRID,
        "metavar": "RANK:PENALTY",
    },
    "--epochs": {"type": int, "default": NetworkSetting.epochs},
    "--run-id": {"help": "carry on this stopped run"},
    "--redis": {
        "metavar": "URL",
        "help": "use this store instead of the warehouse's cache table",
    },
    "--top-k": {"type": int, "default": DEFAULT_TOP_K},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}
COMMANDS = {
    "load": (_load, "warehouse lines catalog --strict --format"),
    "load-all-fields": (_load_all_fields, "warehouse lines --format"),
    "features": (_features, "warehouse --cut-tolerance --resume --format"),
    "factorize": (_factorize, "warehouse --grid --format"),
    "network": (_network, "warehouse --epochs --run-id --format"),
    "export": (_export, "warehouse --redis --format"),
    "refresh": (_refresh, "warehouse lines --redis --format"),
    "all": (_all, "warehouse lines catalog --grid --epochs --redis --format"),
    "recommend": (_recommend, "warehouse user_id --top-k --redis --format"),
    "serve": (_serve, "warehouse requests --top-k --redis --format"),
    "popular": (_popular, "warehouse --top-k --redis --format"),
    "status": (_status, "warehouse --redis --format"),
    "audit": (_audit, "warehouse --format"),
    "ingest": (_ingest, "folder lines"),
    "query": (_query, "name data"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoprec", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in [*arg_names.split(), "--output"]:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


@scratch_scope()
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exit with an error message if a table is missing or the cache is down."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoprec").setLevel(logging.INFO)
    try:
        result = args.action(spark or create_session(), args)
    except (MissingTableError, SinkUnavailableError) as error:
        raise SystemExit(f"shoprec: {error}") from error
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
