"""Command-line interface: ``python -m viewtide JOB --data FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import signal
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.windows import Windows
from viewtide.plans import JOBS
from viewtide.session import build_session
from viewtide.sources.tables import OutputDirectory
from viewtide.streaming.runs import StreamRun


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    result_df = run_job(build_session(), args)
    if args.show:
        result_df.show(args.show, truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="viewtide", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input datasets"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables and state"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        for parameter in _get_job_parameters(job).values():
            _add_options(subparser, parameter)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it doesn't write its own output, publish its result under the job name."""
    job = args.function
    parameters = _get_job_parameters(job)
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "windows" in parameters:
        job_kwargs["windows"] = Windows(args.window_size, args.hop, args.grace)
    if "output_dir" in parameters:
        return job(spark, args.data, output_dir=args.output, **job_kwargs)
    if "run" not in parameters:
        return OutputDirectory(spark, args.output).publish(
            args.job, job(spark, args.data, **job_kwargs)
        )
    run = StreamRun(
        spark,
        args.output,
        trigger=args.trigger,
        max_files=args.max_files,
        deliveries=args.deliveries,
        fresh=args.fresh,
    )
    with _stop_on_signals(run):
        return job(spark, args.data, run=run, **job_kwargs)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if parameter.name == "windows":
        for option, seconds in (
            ("--window-size", default.size),
            ("--hop", default.hop),
            ("--grace", default.grace),
        ):
            parser.add_argument(
                option,
                type=int,
                default=seconds,
                metavar="SECONDS",
                help="default: %(default)s",
            )
    elif parameter.name == "run":
        parser.add_argument(
            "--trigger",
            help='keep running, with a batch every interval such as "10 seconds"',
        )
        parser.add_argument(
            "--max-files", type=int, help="read at most this many files per batch"
        )
        parser.add_argument(
            "--deliveries",
            type=int,
            default=1,
            help="replay a stored log in this many parts",
        )
        parser.add_argument(
            "--fresh",
            action="store_true",
            help="ignore saved state and start from the beginning",
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", action="store_true"
        )
    elif parameter.name != "output_dir":
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        nargs = "+" if isinstance(default, tuple) else None
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=arg_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


@contextmanager
def _stop_on_signals(run: StreamRun) -> Iterator[None]:
    old_handlers = {
        signum: signal.signal(signum, lambda *_: run.stop())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)
