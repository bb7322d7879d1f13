"""Run a job or a query from the command line.

Each job parameter is exposed as a flag. Flags can also be read from a file passed as @FILE, with
one name=value per line and # for comments.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from crossgrain.jobs import incremental, ingest, learning, maintenance, reports
from crossgrain.queries import QUERIES
from crossgrain.session import session_builder
from crossgrain.settings import LEGACY_RULES, Rules
from crossgrain.sources.storage import validate_paths
from crossgrain.streaming import current, files, keyed_table, totals

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "report": reports.report,
    "report-from-files": reports.report_from_files,
    "report-from-lines": reports.report_from_lines,
    "report-per-year": reports.report_per_year,
    "report-sweep": reports.report_sweep,
    "consolidate-files": ingest.consolidate_files,
    "pack-files": ingest.pack_files,
    "load-files": ingest.load_files,
    "load-new-files": incremental.load_new_files,
    "load-lines": ingest.load_lines,
    "load-titles": ingest.load_titles,
    "export-ratings": ingest.export_ratings,
    "audit-files": ingest.audit_files,
    "quarantine-files": ingest.quarantine_files,
    "quarantine-lines": ingest.quarantine_lines,
    "deduplicate-ratings": maintenance.deduplicate_ratings,
    "sort-ratings": maintenance.sort_ratings,
    "extract-core": maintenance.extract_core,
    "merge-titles": maintenance.merge_titles,
    "merge-feed": maintenance.merge_feed,
    "build-history": maintenance.build_history,
    "reload-movies": maintenance.reload_movies,
    "fit-tastes": learning.fit_tastes,
    "evaluate-tastes": learning.evaluate_tastes,
    "recommend": learning.recommend,
    "stream-files": files.stream_files,
    "stream-top-movies": totals.stream_top_movies,
    "stream-daily-ratings": totals.stream_daily_ratings,
    "stream-movie-means": current.stream_movie_means,
    "stream-favourites": current.stream_favourites,
    "stream-report": current.stream_report,
    "snapshot-table": keyed_table.snapshot_table,
}

_HELP = {
    "files": "folder of per-movie rating files, or a .parquet table of them",
    "lines": "consolidated rating text: user,rating,date,movie",
    "titles": "title list: movie,year,title",
    "ratings": "Parquet table of ratings",
    "movies": "Parquet table of movies",
    "feed": "Parquet table of rating events",
    "runs": "Parquet table of requested settings",
    "tastes": "taste model written by fit-tastes",
    "table": "table that a stream keeps current, such as OUTPUT/means",
    "data_dir": "folder with one <table>.parquet per table",
    "output": "where the result goes",
    "output_dir": "folder for all that the query writes",
    "consolidated": "where the consolidated ratings go",
    "quarantine": "where unusable input goes",
    "ledger": "where the record of loaded files is kept",
    "errors": "where the held-out errors go",
    "min_raters": "R: the raters a movie needs",
    "min_movies": "the distinct movies a user needs",
    "groups": "the most groups to divide the linked movies into",
    "movie_count": "M: the number of top movies",
    "user_count": "U: the number of contrarians",
    "rules": "count rows and break ties the older way",
    "count": "the length of each list",
    "days_per_pass": "the arrival days to load with one scan",
    "hold_out_from": "first review date (yyyy-mm-dd) not to learn from",
    "rank": "the length of a taste vector",
    "iterations": "how often users and movies are fitted to each other",
    "bias_penalty": "the pull of each bias towards zero, in ratings",
    "taste_penalty": "the pull of each taste towards zero, in ratings",
    "noise": "the variance of ratings that no model explains",
    "late_after_days": "the days after its review within which an event must be received",
    "files_per_batch": "the most input files in one micro-batch",
    "every": "keep watching at this interval, e.g. '1 minute', instead of catching up once",
}
_SHORT_FLAGS = {"min_raters": ["-R"], "movie_count": ["-M"], "user_count": ["-U"]}
_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        name, has_value, value = (part.strip() for part in arg_line.partition("="))
        if not name or name.startswith("#"):
            return []
        flag = f"-{name}" if len(name) == 1 else _format_flag(name)
        return [f"{flag}={value}" if has_value else flag]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a ``query NAME`` subcommand per query."""
    parser = _Parser(prog="crossgrain", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(subparsers, JOBS)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a data folder."
    )
    _add_commands(query_parser.add_subparsers(required=True, metavar="NAME"), QUERIES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with an error message and status 2 on invalid settings or paths."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crossgrain").setLevel(logging.INFO)
    try:
        job_kwargs = {
            parameter.name: _get_argument_value(parameter, args)
            for parameter in _get_job_parameters(args.job)
        }
        spark = session_builder().getOrCreate()
        if args.save:
            validate_paths(spark, reads=[], creates=[args.save])
        result = args.job(spark, **job_kwargs)
    except (ValueError, OSError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _add_commands(subparsers: Any, jobs: Mapping[str, Job]) -> None:
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        parser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_parameter_flags(parser, parameter)
        parser.add_argument(
            "--show", type=int, default=25, help="the result rows to print"
        )
        parser.add_argument(
            "--save", help="a new Parquet table for the result, instead"
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter_flags(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add one flag for a scalar parameter, or one per field for a settings dataclass."""
    if dataclasses.is_dataclass(parameter.annotation):
        for field in dataclasses.fields(parameter.annotation):
            _add_flag(parser, field.name, field.type, field.default)
    else:
        _add_flag(parser, parameter.name, parameter.annotation, parameter.default)


def _add_flag(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: Any
) -> None:
    if arg_type is Rules:
        flag_options = {
            "action": "store_const",
            "const": LEGACY_RULES,
            "default": default,
        }
        parser.add_argument(
            "--legacy-rules", dest=name, help=_HELP[name], **flag_options
        )
        return
    required = default is inspect.Parameter.empty
    parser.add_argument(
        *_SHORT_FLAGS.get(name, []),
        _format_flag(name),
        type=_CONVERTERS.get(arg_type, str),
        required=required,
        default=None if required else default,
        help=_HELP[name]
        + ("" if required or default is None else " (default: %(default)s)"),
    )


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_argument_value(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    if dataclasses.is_dataclass(parameter.annotation):
        field_names = (field.name for field in dataclasses.fields(parameter.annotation))
        return parameter.annotation(
            **{name: getattr(args, name) for name in field_names}
        )
    return getattr(args, parameter.name)
