"""The command line: `python -m placewords <command> --help` describes each job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from placewords.functions.grid import Grid
from placewords.functions.rectangles import BOUNDS, Area
from placewords.functions.text import DEFAULT_LANGUAGES, Tokenizer
from placewords.operators.lda import LdaSettings
from placewords.operators.timings import summarize_timings
from placewords.operators.topics import TopicSettings
from placewords.plans.reports import write_geotagged
from placewords.plans.sweeps import run_sweeps
from placewords.plans.topic_run import run_on_files
from placewords.plans.web_corpus import build_corpus_files
from placewords.plans.weighted_reuse import run_weighted_on_files
from placewords.queries.catalog import QUERIES
from placewords.session import build_session
from placewords.sources.corpus_area import read_corpus_area
from placewords.sources.lines import read_lines
from placewords.sources.tables import SCHEMAS
from placewords.sources.timing_files import read_timing_files
from placewords.storage import publish


def _build_grid(options: argparse.Namespace) -> Grid:
    area = Area(options.tlx, options.tly, options.brx, options.bry)
    return Grid(area, options.step, options.partial)


def _build_topic_settings(options: argparse.Namespace) -> TopicSettings:
    return TopicSettings(
        LdaSettings(options.k, options.iterations, options.seed),
        Tokenizer.for_languages(options.languages, options.charset),
        options.method,
    )


def topics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find k labelled topics in every cell of an area."""
    grid = _build_grid(options)
    settings = _build_topic_settings(options)
    job = (spark, options.dataset, grid, settings, options.output, options.store)
    if options.blend:
        run_weighted_on_files(*job, options.multiline)
    else:
        run_on_files(
            *job,
            bool(options.reuse),
            options.saves,
            options.multiline,
            options.as_stored,
        )


def corpus(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn files of geotagged URL sets and a log of fetched pages into corpus files."""
    fetches = spark.read.schema(SCHEMAS["http_responses"]).parquet(options.fetch_log)
    build_corpus_files(spark, options.url_files, fetches, options.output)


def scatter(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make corpus files from lines of text, giving each a random whole-number position."""
    texts = read_lines(spark, options.texts).selectExpr(
        "line_id AS doc_id", "line AS text"
    )
    write_geotagged(texts, options.low, options.high, options.output, options.seed)


def sweeps(spark: SparkSession, options: argparse.Namespace) -> None:
    """Time the topic job over input shares, area sizes, steps and overlaps."""
    grid = _build_grid(options)
    settings = _build_topic_settings(options)
    quarantine = f"{options.output}/quarantine"
    read = read_corpus_area(
        spark, options.dataset, grid.area, quarantine, options.multiline
    )
    measurements = run_sweeps(
        read.documents, grid, settings, f"{options.output}/measurements"
    )
    publish(summarize_timings(measurements), f"{options.output}/summary")


def timings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Summarise CSV files of `id,time` as the points and error bars of logarithmic charts."""
    publish(summarize_timings(read_timing_files(spark, options.files)), options.output)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables and write its result as Parquet."""
    publish(QUERIES[options.name](spark, options.data_dir), options.output)


def _add_run_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("k", type=int, help="topics per cell")
    for name, meaning in zip(BOUNDS, ("left", "top", "right", "bottom")):
        command.add_argument(name, type=float, help=f"{meaning} edge of the area")
    command.add_argument("step", type=float, help="side of a cell")
    command.add_argument(
        "dataset", help="CSV file or folder, table *.parquet or located corpus"
    )
    command.add_argument(
        "--multiline", action="store_true", help="quoted texts may span lines"
    )
    command.add_argument("--method", choices=["lda", "count"], default="lda")
    command.add_argument("--iterations", type=int, default=LdaSettings.iterations)
    command.add_argument("--seed", type=int, default=LdaSettings.seed)
    command.add_argument(
        "--languages", nargs="*", default=DEFAULT_LANGUAGES, help="of stop words"
    )
    command.add_argument("--charset", choices=["ascii", "unicode"], default="ascii")
    command.add_argument(
        "--partial",
        choices=["drop", "clip"],
        default="drop",
        help="cells cut off at the border",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placewords")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("--output", required=True, help="folder to write to")
        command.set_defaults(job=job)
        return command

    command = add(topics)
    _add_run_arguments(command)
    command.add_argument(
        "reuse", type=int, help="0 fits every cell, 1 only those not yet stored"
    )
    command.add_argument(
        "--store", required=True, help="folder in which runs share their cells"
    )
    command.add_argument(
        "--saves", type=int, default=1, help="how often to save finished cells"
    )
    command.add_argument(
        "--as-stored",
        action="store_true",
        help="if all cells are stored, ignore changed files",
    )
    command.add_argument(
        "--blend",
        action="store_true",
        help="approximate from the last overlapping run instead",
    )

    command = add(corpus)
    command.add_argument("url_files", help="CSV file or folder of x,y,{url|url|...}")
    command.add_argument("fetch_log", help="Parquet table of HTTP responses")

    command = add(scatter)
    command.add_argument("low", type=int, help="smallest coordinate")
    command.add_argument("high", type=int, help="largest coordinate")
    command.add_argument("texts", help="file or folder with one text per line")
    command.add_argument("--seed", type=int, default=0)

    _add_run_arguments(add(sweeps))
    add(timings).add_argument("files", help="CSV file or folder, one sweep per file")

    command = add(query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir", help="folder of input tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.job(build_session(), options)
