"""Turn raw staff files and feeds into clean lake datasets and a warehouse table."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from rosterlake.cli import checks, datasets, streams, warehouse
from rosterlake.cli.options import OPTIONS
from rosterlake.session import build_session

COMMANDS = [
    *datasets.commands,
    *warehouse.commands,
    *checks.commands,
    *streams.commands,
]


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments and set `run` to the selected command's handler."""
    parser = argparse.ArgumentParser(prog="rosterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, options in COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=handler, run_at=datetime.now(timezone.utc))
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its row counts."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    for metric, count in args.run(build_session(), args).items():
        print(f"{metric}: {count}")
