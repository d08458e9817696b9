"""Command-line interface for the Wi-Fi positioning jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from atrium.defaults import DRIFT_THRESHOLD, HOLDOUT_FROM
from atrium.models import presets
from atrium.operators.readings import union_visits_and_requests
from atrium.plans import experiments, ingest, locate, upkeep, validate
from atrium.queries.catalogue import get_query_registry
from atrium.session import build_session
from atrium.sources import deliveries, schemas
from atrium.sources.inputs import Inputs
from atrium.sources.writers import write_table
from atrium.streaming.answering import RankerAnswering, VoteAnswering
from atrium.streaming.counters import AccuracyMonitor, HourlyFootfall, ShopPopularity
from atrium.streaming.feeds import read_feed
from atrium.streaming.frequent_wifi import FrequentWifi
from atrium.streaming.stays import MallStays

Settings = TypeVar("Settings")

_RANKER_JOBS = {"predict": locate.by_ranker, "validate": validate.ranker}
_JOBS = {
    "history": _RANKER_JOBS,
    "top-wifi": _RANKER_JOBS,
    "linear": _RANKER_JOBS,
    "indicators": _RANKER_JOBS,
    "fingerprint": {
        "predict": locate.by_fingerprint,
        "validate": validate.fingerprint_models,
    },
    "nearest": {"predict": locate.by_nearest_shop, "validate": validate.nearest_shop},
    "radio-map": {"predict": locate.by_radio_map, "validate": validate.radio_map},
}
_FILE_LAYOUTS = {
    "shops": deliveries.SHOP_FILES,
    "visits": deliveries.VISIT_FILES,
    "requests": deliveries.REQUEST_FILES,
}


def _parse_iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}

# Each option overrides the field of the same name in the chosen preset.
_MODEL_OPTIONS = {
    "train_from": {
        "type": _parse_iso_date,
        "help": "count popularity over the visits before this day",
    },
    "recent_only": {
        **_BOOLEAN_FLAG,
        "help": "learn only from the visits since --train-from",
    },
    "neighbours": {
        "type": int,
        "help": "nearest shops that serve as negatives for each visit",
    },
    "crossed": {
        **_BOOLEAN_FLAG,
        "help": "cross the connected and strongest access point with the shop",
    },
    "distance_rank": {
        **_BOOLEAN_FLAG,
        "help": "add the candidate's rank by distance as a feature",
    },
    "rate": {"type": float, "help": "learning rate of boosting"},
    "depth": {"type": int, "help": "greatest tree depth"},
    "leaves": {"type": int, "help": "most leaves in a ranker's tree"},
    "leaf_pairs": {"type": int, "help": "fewest pairs in a leaf of a ranker's tree"},
    "rounds": {"type": int, "help": "boosting rounds"},
    "patience": {
        "type": int,
        "help": "rounds without gain after which a mall's model stops",
    },
    "min_gain": {
        "type": float,
        "help": "log likelihood that a split in a mall's model must gain",
    },
    "validation_share": {
        "type": float,
        "help": "share of visits held back to choose each mall's best round",
    },
    "signal_bins": {
        "type": int,
        "help": "quantiles of an access point's strength that trees may split at",
    },
    "position_bins": {
        "type": int,
        "help": "quantiles of a coordinate that trees may split at",
    },
    "lane_visits": {"type": int, "help": "visits of a mall that one task works on"},
    "block_shops": {
        "type": int,
        "help": "shops of a mall that a report is paired with at a time",
    },
    "histogram_megabytes": {
        "type": int,
        "help": "memory of a task for the histograms of a ranker's tree",
    },
    "checkpoint_rounds": {
        "type": int,
        "help": "rounds of a ranker that a lost executor may cost",
    },
    "cache_nodes_from": {
        "type": int,
        "help": "pairs from which each remembers its node in a ranker's deep tree",
    },
    "seed": {"type": int, "help": "seed of the tree learners"},
    "c": {"type": float, "help": "inverse strength of the logistic ranker's penalty"},
    "iterations": {"type": int, "help": "most iterations of the logistic ranker"},
    "tolerance": {
        "type": float,
        "help": "relative gain below which the logistic ranker has converged",
    },
    "min_readings": {
        "type": int,
        "help": "readings an access point needs to be a feature",
    },
    "mall_groups": {
        "type": int,
        "help": "groups of malls whose answers are each kept through a stop",
    },
}


def _apply_overrides(settings: Settings, overrides: dict[str, object]) -> Settings:
    """Return a copy of the settings with overrides applied recursively, popping each one from ``overrides``."""
    changes = {}
    for field in fields(settings):
        value = getattr(settings, field.name)
        if is_dataclass(value):
            changes[field.name] = _apply_overrides(value, overrides)
        elif field.name in overrides:
            changes[field.name] = overrides.pop(field.name)
    return replace(settings, **changes)


def resolve_model_settings(args: argparse.Namespace) -> presets.Settings | None:
    """Return the method's preset with command-line overrides applied, or None for a model-free method."""
    overrides = {
        name: getattr(args, name)
        for name in _MODEL_OPTIONS
        if getattr(args, name) is not None
    }
    preset = (presets.COMPACT_PRESETS if args.compact else presets.FULL_PRESETS).get(
        args.method
    )
    settings = preset and _apply_overrides(preset, overrides)
    if overrides:
        raise SystemExit(
            f"The method {args.method} has no setting {', '.join(overrides)}"
        )
    return settings


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _require_table_path(args: argparse.Namespace, table: str) -> str:
    path = getattr(args, table)
    if path is None:
        raise SystemExit(f"This job needs --{table}")
    return path


def _run_locate(args: argparse.Namespace) -> None:
    settings = resolve_model_settings(args)
    if args.mode == "predict":
        _require_table_path(args, "requests")
    if args.mode == "validate" or args.method != "nearest":
        _require_table_path(args, "visits")
    inputs = Inputs.read(
        _get_or_create_session(), args.shops, args.visits, args.requests
    )
    if args.strict:
        ingest.quarantine(inputs, args.output, strict=True)
    job_kwargs = {} if settings is None else {"settings": settings}
    if args.mode == "validate":
        job_kwargs["holdout_from"] = args.holdout_from
    _JOBS[args.method][args.mode](inputs, args.output, **job_kwargs)


def _run_retrain(args: argparse.Namespace) -> None:
    settings = resolve_model_settings(args)
    inputs = Inputs.read(
        _get_or_create_session(),
        args.shops,
        _require_table_path(args, "visits"),
        _require_table_path(args, "requests"),
    )
    lines = deliveries.read_lines(inputs.spark, args.files)
    upkeep.retrain_drifted_malls(inputs, lines, args.output, settings, args.drift_share)


def _run_tune_rounds(args: argparse.Namespace) -> None:
    settings = resolve_model_settings(args)
    inputs = Inputs.read(
        _get_or_create_session(), args.shops, _require_table_path(args, "visits")
    )
    write_table(
        experiments.loss_by_round(inputs, settings), f"{args.output}/loss_by_round"
    ).filter("best").show()


def _run_early_stop(args: argparse.Namespace) -> None:
    settings = resolve_model_settings(args)
    if not settings.boosting.patience:
        raise SystemExit("This job needs --patience")
    inputs = Inputs.read(
        _get_or_create_session(), args.shops, _require_table_path(args, "visits")
    )
    write_table(
        experiments.early_stopping(inputs, args.output, settings),
        f"{args.output}/answers",
    )


def _run_fit_weights(args: argparse.Namespace) -> None:
    settings = resolve_model_settings(args)
    inputs = Inputs.read(
        _get_or_create_session(), args.shops, _require_table_path(args, "visits")
    )
    experiments.indicator_weights(inputs, args.output, settings).groupBy(
        "feature"
    ).count().show(50)


def _run_check(args: argparse.Namespace) -> None:
    inputs = Inputs.read(
        _get_or_create_session(), args.shops, args.visits, args.requests
    )
    ingest.clean_inputs(inputs, args.output, args.strict).groupBy(
        "source", "fault"
    ).count().show()


def _run_ingest(args: argparse.Namespace) -> None:
    lines = deliveries.read_lines(_get_or_create_session(), args.files)
    ingest.ingest_files(lines, _FILE_LAYOUTS[args.table], args.output).groupBy(
        "status"
    ).count().show()


def _run_stream(args: argparse.Namespace) -> None:
    inputs = Inputs.read(_get_or_create_session(), args.shops, args.visits)
    shops, path = inputs.shops, args.output

    def read_stream(table: str) -> DataFrame:
        return read_feed(
            inputs.spark,
            _require_table_path(args, table),
            schemas.REPORTS[table],
            args.files_per_batch,
        )

    match args.job:
        case "vote":
            stream = read_stream("requests")
            job = VoteAnswering(shops, inputs.visits, path)
        case "ranker":
            settings = presets.COMPACT_TOP_WIFI if args.compact else presets.TOP_WIFI
            stream = read_stream("requests")
            job = RankerAnswering(shops, inputs.visits, path, settings)
        case "frequent-wifi":
            stream = union_visits_and_requests(
                read_stream("visits"), read_stream("requests")
            )
            job = FrequentWifi(shops, path)
        case "monitor":
            stream = read_stream("visits")
            job = AccuracyMonitor(shops, inputs.visits, path, args.frozen_at)
        case job_name:
            job_classes = {
                "popularity": ShopPopularity,
                "footfall": HourlyFootfall,
                "stays": MallStays,
            }
            stream = read_stream("visits")
            job = job_classes[job_name](shops, path)
    job.start(stream, args.every).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    query = get_query_registry()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        _get_or_create_session(),
        args.data,
        **({"output_dir": args.output} if accepts_output_dir else {}),
    )
    (write_table(result, f"{args.output}/result") if args.output else result).show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_query_registry().items():
        print(f"{name:<29}{inspect.getdoc(query)}")


def _add_path_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--shops", required=True, help="the shop list, as Parquet or headed CSV"
    )
    parser.add_argument("--visits", help="reports with a known shop")
    parser.add_argument("--requests", help="reports to locate")
    parser.add_argument(
        "--output", required=True, help="folder for all that the job writes"
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--compact", action="store_true", help="start from the small, quick preset"
    )
    for name, option in _MODEL_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", **option)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="atrium", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    locate_parser = add_command(
        "locate", _run_locate, "name a shop for each request, or test a model"
    )
    locate_parser.add_argument("method", choices=_JOBS)
    _add_path_options(locate_parser)
    locate_parser.add_argument(
        "--mode", choices=["predict", "validate"], default="predict"
    )
    locate_parser.add_argument(
        "--holdout-from",
        type=_parse_iso_date,
        default=HOLDOUT_FROM,
        help="first day to test on",
    )
    locate_parser.add_argument(
        "--strict", action="store_true", help="fail on any invalid row"
    )
    _add_model_options(locate_parser)

    retrain_parser = add_command(
        "retrain",
        _run_retrain,
        "retrain the fingerprint models of malls whose access points changed",
    )
    retrain_parser.set_defaults(method="fingerprint")
    _add_path_options(retrain_parser)
    retrain_parser.add_argument(
        "--files",
        required=True,
        help="delivered visits, as CSV files or a table of their lines",
    )
    retrain_parser.add_argument(
        "--drift-share",
        type=float,
        default=DRIFT_THRESHOLD,
        help="share of new access points to exceed",
    )
    _add_model_options(retrain_parser)

    tune_parser = add_command(
        "tune-rounds",
        _run_tune_rounds,
        "report the history ranker's loss after every boosting round",
    )
    tune_parser.set_defaults(method="history")
    _add_path_options(tune_parser)
    _add_model_options(tune_parser)

    early_stop_parser = add_command(
        "early-stop",
        _run_early_stop,
        "fit each mall's model until unseen visits stop gaining",
    )
    early_stop_parser.set_defaults(method="fingerprint")
    _add_path_options(early_stop_parser)
    _add_model_options(early_stop_parser)

    weights_parser = add_command(
        "fit-weights",
        _run_fit_weights,
        "publish a weight for every id and cross of access point and shop",
    )
    weights_parser.set_defaults(method="indicators")
    _add_path_options(weights_parser)
    _add_model_options(weights_parser)

    check_parser = add_command(
        "check", _run_check, "split the inputs into clean and invalid rows"
    )
    _add_path_options(check_parser)
    check_parser.add_argument(
        "--strict", action="store_true", help="fail on any invalid row"
    )

    ingest_parser = add_command(
        "ingest", _run_ingest, "parse delivered CSV files, setting broken lines aside"
    )
    ingest_parser.add_argument("table", choices=_FILE_LAYOUTS)
    ingest_parser.add_argument(
        "--files", required=True, help="CSV files, or a table of their lines"
    )
    ingest_parser.add_argument(
        "--output", required=True, help="folder for the records and the quarantine"
    )

    stream_parser = add_command(
        "stream", _run_stream, "process the files that arrive in --visits or --requests"
    )
    job_names = [
        "vote",
        "ranker",
        "popularity",
        "frequent-wifi",
        "footfall",
        "stays",
        "monitor",
    ]
    stream_parser.add_argument("job", choices=job_names)
    _add_path_options(stream_parser)
    stream_parser.add_argument(
        "--every", help="keep polling, such as '1 minute', and do not stop when done"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    stream_parser.add_argument(
        "--compact", action="store_true", help="train the small, quick ranker"
    )
    stream_parser.add_argument(
        "--frozen-at",
        type=_parse_iso_date,
        default=HOLDOUT_FROM,
        help="first day to monitor",
    )

    query_parser = add_command(
        "query", _run_query, "run a named query on a data folder"
    )
    query_parser.add_argument("name", choices=get_query_registry(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the result and whatever else the query writes"
    )

    add_command("list", _list_queries, "list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("atrium").setLevel(logging.INFO)
    args.run(args)
