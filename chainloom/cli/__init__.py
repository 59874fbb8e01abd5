"""Command-line interface. Run `python -m chainloom --help` to list the commands."""

import logging
from collections.abc import Sequence

from chainloom.cli.arguments import build_parser
from chainloom.cli.settings import Settings
from chainloom.operators.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chainloom").setLevel(logging.INFO)
    with scratch_scope():
        return args.action(Settings(args), args) or 0
