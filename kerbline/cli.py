"""Command-line interface: ``python -m kerbline JOB SOURCE... [--output PATH]``. Job parameters map to CLI options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from kerbline.catalog import JOBS, Job
from kerbline.inputs import LineIds, DateRangeSource, Source
from kerbline.models.arima import Order
from kerbline.session import build_session

PREVIEW_ROWS = 20


def _parse_arima_order(text: str) -> Order:
    p, d, q = map(int, text.split(","))
    return p, d, q


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date | None: {"type": date.fromisoformat},
    LineIds: {"type": int, "nargs": "+"},
    Sequence[Order]: {"type": _parse_arima_order, "nargs": "+", "metavar": "P,D,Q"},
}


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source, *options = inspect.signature(job.run).parameters.values()
    parser.add_argument(
        "source",
        nargs=1 if source.annotation is str else "+",
        help="input folder or files",
    )
    if source.annotation == Source:
        date_kwargs = {
            "nargs": 2,
            "type": date.fromisoformat,
            "metavar": ("FIRST", "LAST"),
        }
        parser.add_argument(
            "--dates", **date_kwargs, help="use only the pings of these service dates"
        )
    for option in options:
        is_required = option.default is option.empty
        kwargs = (
            {"required": True}
            if is_required
            else {"default": option.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            **_ARGPARSE_KWARGS_BY_TYPE[option.annotation],
            **kwargs,
        )
    if not job.has_own_output:
        parser.add_argument(
            "--output",
            help=f"new folder for the CSV file; without it, {PREVIEW_ROWS} rows are shown",
        )
        parser.add_argument(
            "--in-parts",
            action="store_true",
            help="leave the CSV in parts instead of one file",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Analyse the position reports of a bus network."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job.run).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result or show a preview of it."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    paths = options.pop("source")
    output = options.pop("output")
    dates = options.pop("dates", None)
    in_parts = options.pop("in_parts", False)
    spark = build_session(f"kerbline {job_name}")
    source = paths[0] if len(paths) == 1 else paths
    if dates:
        source = DateRangeSource(source, *dates)
    if output:
        JOBS[job_name].export(spark, source, output, in_parts, **options)
    else:
        JOBS[job_name].run(spark, source, **options).show(PREVIEW_ROWS, truncate=40)
