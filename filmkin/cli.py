"""Command-line interface with one subcommand per file-based or table-based job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmkin import plans, streaming
from filmkin.operators.collaborative import (
    COSINE_FILTERING,
    NEAREST_NEIGHBORS,
    PEARSON_FILTERING,
)
from filmkin.plans import (
    content,
    erasure,
    from_files,
    ingest,
    releases,
    text_ids,
    timeline,
)
from filmkin.session import build_session
from filmkin.sources.delivery import Delivery, MalformedLinesError
from filmkin.sources.releases import Releases
from filmkin.sources.store import Output
from filmkin.sources.tables import SchemaError, visitor_ratings_to_df
from filmkin.streaming.ratings import ingest_rating_files
from filmkin.streaming.runner import Pace
from filmkin.workspace import scratch

Job = Callable[..., DataFrame]

_RECOMMENDER_CONFIGS = {
    "knn": NEAREST_NEIGHBORS,
    "cosine": COSINE_FILTERING,
    "pearson": PEARSON_FILTERING,
}


def get_table_jobs() -> dict[str, Job]:
    """Discover all exported jobs that accept a ``tables_dir`` parameter, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job
        for module in modules
        for name in getattr(module, "__all__", ())
        if "tables_dir" in inspect.signature(job := getattr(module, name)).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and run the command in ``argv``, which defaults to the process arguments."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("filmkin").setLevel(logging.INFO)
    try:
        execute(build_session(f"filmkin {arguments.command}"), arguments)
    except (MalformedLinesError, SchemaError, erasure.IncompleteErasureError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def execute(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command and clean up its intermediate tables, even on failure."""
    with scratch(spark):
        result_df = arguments.run(spark, arguments)
        if arguments.show:
            result_df.show(arguments.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Each subcommand sets ``run`` to a ``(spark, arguments)`` handler."""
    parser = argparse.ArgumentParser(
        prog="filmkin", description="Movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        description = re.sub(":func:|`", "", inspect.getdoc(job))
        sub = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        sub.add_argument("--input", required=True, metavar="FOLDER")
        sub.add_argument("--output", required=True, metavar="FOLDER")
        sub.add_argument(
            "--show", type=int, metavar="ROWS", help="print some rows of the result"
        )
        sub.set_defaults(job=job, run=handler)
        return sub

    def add_file_command(
        name: str, job: Job, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        sub = add_command(name, job, handler)
        for dataset in ("ratings", "movies", "genres"):
            help_text = (
                f"file, folder or pattern within the input folder (default: {dataset})"
            )
            sub.add_argument(
                f"--{dataset}", default=dataset, metavar="NAME", help=help_text
            )
        sub.add_argument(
            "--strict", action="store_true", help="stop on a malformed line"
        )
        return sub

    for name, job in (
        ("cosine", from_files.run_cosine_job),
        ("pearson", from_files.run_pearson_job),
        ("knn", from_files.run_knn_job),
    ):
        sub = add_file_command(name, job, _run_for_users)
        sub.add_argument("--users", type=int, nargs="+", required=True, metavar="ID")

    sub = add_file_command("text-ids", text_ids.run_text_id_job, _run_for_text_ids)
    sub.add_argument("--users", nargs="+", metavar="ID", help="default: everyone")
    sub.add_argument("--method", choices=_RECOMMENDER_CONFIGS, default="knn")

    sub = add_file_command("content", content.run_content_job, _run_content)
    ratings_group = sub.add_mutually_exclusive_group(required=True)
    ratings_group.add_argument(
        "--rated", type=_rated_movie, nargs="+", metavar="MOVIE=RATING"
    )
    ratings_group.add_argument(
        "--visitor-ratings", metavar="PARQUET", help="ratings of many visitors"
    )

    add_file_command("title-lists", from_files.run_title_lists_job, _run_on_files)
    add_file_command("load-ratings", ingest.load_ratings, _run_on_files)
    add_file_command("load-movies", ingest.load_movies, _run_on_files)

    sub = add_file_command("release", releases.run_release_job, _run_release)
    sub.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the stored tables"
    )
    sub = add_command("erase", erasure.run_erasure_job, _run_erasure)
    sub.add_argument("--users", type=int, nargs="+", required=True, metavar="ID")
    sub = add_command("ratings-as-of", timeline.ratings_as_of, _run_as_of)
    sub.add_argument(
        "--time", type=datetime.fromisoformat, required=True, help="in ISO 8601"
    )
    sub = subparsers.add_parser("roll-back", help=inspect.getdoc(Releases.roll_back))
    sub.add_argument("--output", required=True, metavar="FOLDER")
    sub.set_defaults(run=_roll_back, show=None)

    for name, job in {
        "ingest_rating_files": ingest_rating_files,
        **get_table_jobs(),
    }.items():
        _add_job_options(
            add_command(name.replace("_", "-"), job, _run_with_options), job
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add options for the job's keyword-only parameters, plus trigger options if it streams."""
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        else:
            help_text = f"default: {default!r}"
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, default=Pace().files_per_batch
        )
        parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
        )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default=None if "output_dir" in parameters else "parquet",
        help="publish the job's result as the table 'result' in this format",
    )


def _rated_movie(text: str) -> tuple[int, float]:
    movie_id, _, rating = text.partition("=")
    return int(movie_id), float(rating)


def _build_input_files(arguments: argparse.Namespace) -> Delivery:
    return Delivery(
        arguments.input, arguments.ratings, arguments.movies, arguments.genres
    )


def _run_on_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return arguments.job(
        spark, _build_input_files(arguments), arguments.output, arguments.strict
    )


def _run_for_users(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    input_files = _build_input_files(arguments)
    ranked_df = arguments.job(
        spark, input_files, arguments.users, arguments.output, arguments.strict
    )
    return ranked_df.orderBy("user_id", "rank")


def _run_for_text_ids(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = (
        arguments.users,
        arguments.strict,
        _RECOMMENDER_CONFIGS[arguments.method],
    )
    ranked_df = arguments.job(
        spark, _build_input_files(arguments), arguments.output, *options
    )
    return ranked_df.orderBy("user_text", "rank")


def _run_content(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.rated:
        ratings_df = visitor_ratings_to_df(spark, arguments.rated)
    else:
        ratings_df = spark.read.parquet(arguments.visitor_ratings)
    ranked_df = arguments.job(
        spark,
        _build_input_files(arguments),
        ratings_df,
        arguments.output,
        arguments.strict,
        report=True,
    )
    return ranked_df.orderBy("visitor_id", "rank")


def _run_release(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    input_files = _build_input_files(arguments)
    return arguments.job(
        spark, arguments.tables, input_files, arguments.output, arguments.strict
    )


def _run_erasure(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return arguments.job(spark, arguments.input, arguments.users, arguments.output)


def _run_as_of(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    ratings_df = arguments.job(spark, arguments.input, arguments.time)
    return Output(spark, arguments.output).publish("ratings", ratings_df)


def _roll_back(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Releases(Output(spark, arguments.output)).roll_back()


def _run_with_options(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    parameters = inspect.signature(arguments.job).parameters
    cli_options = {**vars(arguments), "output_dir": arguments.output}
    if "pace" in parameters:
        cli_options["pace"] = Pace(arguments.files_per_batch, arguments.every)
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in parameters
    }
    result_df = arguments.job(spark, arguments.input, **job_kwargs)
    if arguments.format:
        return Output(spark, arguments.output).publish(
            "result", result_df, arguments.format
        )
    return result_df
