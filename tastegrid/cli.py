"""CLI: `python -m tastegrid <command> ...` or `spark-submit tastegrid/__main__.py <command> ...`."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tastegrid.jobs.feed import refresh_recommendations, score_likes
from tastegrid.jobs.marketplace import recommend_by_index, run_experiment, score_ratings
from tastegrid.jobs.preparation import (
    SUBSET_ROWS,
    build_id_mappings,
    export_subset,
    load_csv,
)
from tastegrid.jobs.recipes import RECIPES, Split
from tastegrid.jobs.reporting import JobResult
from tastegrid.jobs.resumable import publish_recommendations
from tastegrid.jobs.shop import export_named_recommendations
from tastegrid.operators import als
from tastegrid.operators.evaluation import HoldoutFallback
from tastegrid.plans import all_queries
from tastegrid.session import build_session

JOBS = {
    "load-csv": load_csv,
    "subset": export_subset,
    "map-ids": build_id_mappings,
    "recommend-named": export_named_recommendations,
    "recommend-indexed": recommend_by_index,
    "experiment": run_experiment,
    "publish": publish_recommendations,
    "score-ratings": score_ratings,
    "refresh": refresh_recommendations,
    "score-likes": score_likes,
}

PATH_OPTIONS = {
    "history": "marketplace ratings (user id, item id, rating): Parquet, or CSV without a header",
    "feed": "marketplace events (id, user id, item id, rating, rated at, received at): Parquet, or CSV as above",
    "user_mapping": "user ids and their indexes: Parquet, or CSV without a header",
    "item_mapping": "item ids and their indexes: Parquet, or CSV without a header",
    "user_factors": "saved marketplace vectors by user index: Parquet",
    "item_factors": "saved marketplace vectors by item index: Parquet",
    "source": "a CSV file or folder with any header",
    "ratings": "shop ratings: Parquet, or CSV with the header userId,productId,rating",
    "products": "shop catalog: Parquet, or CSV with the header productId,productName",
    "output": "folder for the job's outputs",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print its report and a preview of the result."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    spark = build_session(arguments.master, dict(arguments.conf))
    result = (
        _run_query(spark, arguments)
        if arguments.command == "query"
        else _run_job(spark, arguments)
    )
    result_df = result.rows
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    if result.report:
        print(json.dumps(result.report, indent=2, ensure_ascii=False))
    if arguments.show:
        result_df.show(arguments.show, truncate=60)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    common = ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    _add_key_value_option(common, "--conf", "a Spark setting")
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: %(default)s)",
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="also write the result rows to this new Parquet folder",
    )

    parser = ArgumentParser(
        prog="tastegrid", description="Recommendations and rating analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        _add_job_options(
            commands.add_parser(
                name,
                parents=[common],
                help=_get_docstring_summary(job),
                description=job.__doc__,
            ),
            job,
        )
    query_parser = commands.add_parser(
        "query", parents=[common], help="Run a ready-made query on a data folder."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="see the list command",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables as <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="folder for what the query stores, if it stores anything"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add CLI options based on the job function's signature."""
    parameters = inspect.signature(job).parameters
    for name, description in PATH_OPTIONS.items():
        if name in parameters:
            parser.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=description
            )
    _add_key_value_option(parser, "--csv-option", "an option for Spark's CSV reader")
    if "n_rows" in parameters:
        parser.add_argument(
            "--rows",
            dest="n_rows",
            type=int,
            default=SUBSET_ROWS,
            help="default: %(default)s",
        )
    for name in sorted(parameters.keys() & {"list_length", "test_days", "train_share"}):
        default = parameters[name].default
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    if "single_file" in parameters:
        parser.add_argument(
            "--many-files",
            dest="single_file",
            action="store_false",
            help="write parts in parallel",
        )
    if "recipe" in parameters:
        default = next(
            name
            for name, recipe in RECIPES.items()
            if recipe == parameters["recipe"].default
        )
        parser.add_argument(
            "--recipe",
            choices=RECIPES,
            default=default,
            help="preset that the options below alter",
        )
        parser.add_argument(
            "--split", type=Split, help=" or ".join(choice.value for choice in Split)
        )
        parser.add_argument(
            "--train-share", type=float, help="share of the ratings that trains"
        )
        parser.add_argument(
            "--fallback",
            type=HoldoutFallback,
            help=" or ".join(choice.value for choice in HoldoutFallback),
        )
    if "recipe" in parameters or "settings" in parameters:
        parser.add_argument("--rank", type=int, help="numbers per vector")
        parser.add_argument(
            "--iterations", type=int, help="times that items and users are solved"
        )
        parser.add_argument(
            "--regularization",
            type=float,
            help="penalty per rating on a vector's squared length",
        )
        parser.add_argument(
            "--seed", type=int, help="seed of the split and of the random start"
        )


def _add_key_value_option(parser: ArgumentParser, flag: str, description: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _run_query(spark: SparkSession, arguments: Namespace) -> JobResult:
    query = all_queries()[arguments.name]
    output_kwargs = (
        {"output": arguments.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return JobResult(query(spark, arguments.data, **output_kwargs), {})


def _run_job(spark: SparkSession, arguments: Namespace) -> JobResult:
    job, options = JOBS[arguments.command], dict(vars(arguments))
    preset = RECIPES.get(options.get("recipe"))
    options["settings"] = _override_settings(
        preset.settings if preset else als.DEFAULT_ALS_SETTINGS, options
    )
    options["recipe"] = preset and _override_settings(preset, options)
    options["csv_options"] = dict(arguments.csv_option)
    return job(
        spark,
        **{
            name: options[name]
            for name in inspect.signature(job).parameters
            if name != "spark"
        },
    )


def _override_settings(defaults, options: dict):
    """Return a copy of `defaults` with the command-line overrides applied."""
    return replace(
        defaults,
        **{
            name: options[name]
            for name in vars(defaults)
            if options.get(name) is not None
        },
    )
