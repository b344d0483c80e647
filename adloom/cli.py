"""Command-line interface: ``python -m adloom list``, ``run`` and ``preview``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from adloom import catalog
from adloom.operators.star import SERVING_VIEW, Star
from adloom.quality import verdicts
from adloom.runtime import materialize
from adloom.session import build_session
from adloom.sources.warehouse import Warehouse

# Parsers for job options, keyed by the type of the parameter's default value.
_OPTION_PARSERS: dict[type, Callable[[str], object]] = {
    bool: lambda text: {"true": True, "false": False}[text],
    int: int,
    str: str,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the job is a quality check that fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "preview":
        warehouse = Warehouse(build_session(args.master), args.data)
        df = (
            Star.open(warehouse).serving_view()
            if args.table == SERVING_VIEW
            else warehouse.read(args.table)
        )
        df.show(args.rows)
        return 0

    job = catalog.discover_jobs()[args.job]
    try:
        options = _parse_job_options(job, args.set, args.out)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    result_df = job(spark, args.data, **options)
    if args.save:
        result_df = Warehouse(spark, args.save).replace(args.job, result_df)
    elif args.job in verdicts.FAILURE_CONDITIONS:
        result_df = materialize(result_df)
    result_df.show(args.rows)
    return 0 if verdicts.report_passes(args.job, result_df) else 1


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--data", required=True, help="folder of input tables")
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    parser = argparse.ArgumentParser(
        prog="adloom", description="Advertising analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "preview", parents=[common_parser], help="show a table or fact_denorm"
    ).add_argument("table")
    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="job")
    run_parser.add_argument("--out", help="folder for the tables that the job keeps")
    run_parser.add_argument(
        "--save",
        help="folder in which to store the whole result, as a table named after the job",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _parse_job_options(
    job: Callable, assignments: Sequence[str], out_dir: str | None
) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    if out_dir and "out_dir" not in parameters:
        raise ValueError(
            f"{job.__name__} keeps no tables; use --save to store its result"
        )
    options: dict[str, object] = {"out_dir": out_dir} if out_dir else {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            options[name] = _OPTION_PARSERS[type(parameters[name].default)](raw_value)
        except (KeyError, ValueError, ArithmeticError) as error:
            raise ValueError(f"{job.__name__} does not take {assignment}") from error
    return options
