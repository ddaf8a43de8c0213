"""Command-line entry point: ``python -m stockcast COMMAND``."""

import logging
import sys
from collections.abc import Sequence

from stockcast.cli.options import build_parser
from stockcast.errors import StockcastError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stockcast").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except StockcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
