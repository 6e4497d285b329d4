"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from silverreel.jobs import JOBS
from silverreel.plans.silver.catalog import query_silver, share_silver
from silverreel.session import DELTA_SETTINGS, build_session, object_store_settings
from silverreel.sources.tables import PlainTable
from silverreel.streaming.increments import AVAILABLE_NOW, Pace
from silverreel.workspace import release_scratch

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_COMMANDS = {**JOBS, "sql": query_silver, "share_silver": share_silver}
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
}


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "pace":
            parser.add_argument(
                "--files-per-increment",
                type=int,
                default=AVAILABLE_NOW.files_per_increment,
            )
            parser.add_argument(
                "--poll-every",
                help='keep running, and look for files at this interval ("5 minutes")',
            )
            parser.add_argument(
                "--forget-after",
                help='forget and skip files this much older than the newest ("90d")',
            )
        elif name != "spark":
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
                **_ARGPARSE_KWARGS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )


def build_parser(
    jobs: Mapping[str, Job] = _COMMANDS, program: str = "silverreel"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job, and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        common = subparser.add_argument_group("session and output")
        common.add_argument(
            "--conf",
            type=_parse_conf_entry,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        common.add_argument(
            "--s3-endpoint",
            metavar="URL",
            help="a self-hosted object store for s3a:// paths",
        )
        common.add_argument(
            "--save", metavar="PATH", help="publish the result as a Parquet folder"
        )
        common.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def get_job_kwargs(options: argparse.Namespace) -> dict[str, object]:
    """Return the keyword arguments for the selected job."""
    param_names = [
        name for name in inspect.signature(options.job).parameters if name != "spark"
    ]
    kwargs = {name: getattr(options, name) for name in param_names if name != "pace"}
    if "pace" in param_names:
        kwargs["pace"] = Pace(
            options.files_per_increment, options.poll_every, options.forget_after
        )
    return kwargs


def build_session_config(options: argparse.Namespace) -> dict[str, str]:
    """Build the Spark config for the selected object store and table format, then apply ``--conf`` overrides."""
    settings = object_store_settings(options.s3_endpoint) if options.s3_endpoint else {}
    if getattr(options, "table_format", None) == "delta":
        settings |= DELTA_SETTINGS
    return settings | dict(options.conf)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("silverreel").setLevel(logging.INFO)
    if "out_dir" in options and options.out_dir is None:
        log.warning(
            "without --out-dir, the tables of this job go to scratch space and are removed when it ends"
        )
    spark = build_session(build_session_config(options))
    try:
        result = options.job(spark, **get_job_kwargs(options))
        if options.save:
            result = PlainTable(spark, options.save).overwrite(result)
        if options.show:
            result.printSchema()
            result.show(options.show, truncate=60)
    finally:
        release_scratch(spark)
