"""Command-line interface: ``python -m tallyhouse <job> [--data DIR] [--lake DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyhouse import __doc__ as description
from tallyhouse.catalogue import jobs, get_job_options
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import build_session

EXIT_FAILED = 1
EXIT_NEEDS_ATTENTION = 3


class _ErrorCounter(logging.Handler):
    """Counts non-fatal errors logged by jobs, such as rejected files, an unbalanced ledger or security alerts."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.errors = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.errors += 1


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--data", help="folder of the input tables; without it, Bronze starts empty"
        )
        subparser.add_argument(
            "--lake",
            help="folder of the tables that jobs write; without it, a trial run",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, a preview",
        )
        for option in get_job_options(job):
            option_type = int if isinstance(option.default, int) else str
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 on failure, or 3 if it completed but logged errors."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("tallyhouse")
    error_counter = _ErrorCounter()
    job = jobs()[args.job]
    logger.setLevel(logging.INFO)
    logger.addHandler(error_counter)
    try:
        options = {
            option.name: getattr(args, option.name) for option in get_job_options(job)
        }
        result_df = job(build_session(), args.data, args.lake, **options)
    except TallyhouseError as exc:
        logger.error("%s failed: %s", args.job, exc)
        return EXIT_FAILED
    finally:
        logger.removeHandler(error_counter)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return EXIT_NEEDS_ATTENTION if error_counter.errors else 0
