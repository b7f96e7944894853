"""Run any job from the command line. A job's keyword arguments are its options."""

import argparse
import inspect
import json
import logging
import pkgutil
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from medley.config import ConfigurationError
from medley.plans import JOBS
from medley.session import build_session, local_session
from medley.sources.snapshots import IncompleteSnapshot
from medley.sources.store import ConnectionFactory

_UNITS = {"d": "days", "h": "hours", "m": "minutes", "s": "seconds"}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def span(text: str) -> timedelta:
    """Parse a duration such as 30d, 2h, 30m or 45s."""
    match = re.fullmatch(r"([0-9]+)([dhms])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def limit(text: str) -> int | None:
    """Parse an integer limit, where ``none`` means unlimited."""
    return None if text == "none" else int(text)


# Maps each parameter annotation to its argparse type converter and metavar.
_ARGUMENT_PARSERS: Mapping[object, tuple[Callable[[str], object], str]] = {
    str: (str, "TEXT"),
    str | None: (str, "TEXT"),
    int: (int, "N"),
    int | None: (limit, "N|none"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (moment, "ISO-TIME"),
    timedelta: (span, "30d|2h|30m"),
    Mapping[str, str] | None: (json.loads, "JSON"),
    Sequence[int]: (json.loads, "JSON"),
    Sequence[Mapping[int, float]] | None: (json.loads, "JSON"),
    ConnectionFactory | None: (pkgutil.resolve_name, "MODULE:FUNCTION"),
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="medley", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result", metavar="PATH", help="a new folder for the result"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    cores = options.pop("local")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("medley").setLevel(logging.INFO)
    spark = local_session(cores) if cores else build_session()
    try:
        result_df = job(spark, **options)
    except (ConfigurationError, IncompleteSnapshot) as exc:
        print(f"medley: {exc}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    result_df.show(truncate=60)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation in _ARGUMENT_PARSERS:
        converter, metavar = _ARGUMENT_PARSERS[parameter.annotation]
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag,
            type=converter,
            metavar=metavar,
            default=argparse.SUPPRESS,
            help=help_text,
        )
