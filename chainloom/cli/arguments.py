"""The commands' options."""

import argparse
from collections.abc import Callable
from datetime import date

from chainloom import jobs
from chainloom.cli import commands
from chainloom.cli.settings import STORED_INPUTS
from chainloom.sources.node import DEFAULT_CONNECTIONS
from chainloom.streaming.job import DEFAULT_INTERVAL
from chainloom.streaming.load import START_POSITIONS

Parser = argparse.ArgumentParser


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _add_repeatable_option(parser: Parser, flag: str, meaning: str, **details) -> None:
    parser.add_argument(
        flag, action="append", default=[], help=f"{meaning}; repeatable", **details
    )


def _add_key_value_option(
    parser: Parser, flag: str, meaning: str, shape="KEY=VALUE", **details
) -> None:
    _add_repeatable_option(parser, flag, meaning, type=_pair, metavar=shape, **details)


def _location_options(parser: Parser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder for tables and checkpoints"
    )
    parser.add_argument(
        "--database", default="chainloom", help="its name in the catalog"
    )
    parser.add_argument("--data", help="folder that holds each input as <name>.parquet")
    _add_key_value_option(
        parser, "--relation", "read an input from the catalog", "INPUT=TABLE"
    )
    _add_repeatable_option(
        parser, "--stored", "read an input from the warehouse", choices=STORED_INPUTS
    )
    parser.add_argument(
        "--raw-format", default="parquet", help="file format of the raw table"
    )
    _add_key_value_option(parser, "--raw-option", "option of that format")
    _add_key_value_option(parser, "--conf", "Spark setting")


def _topic_options(parser: Parser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka instead of folders"
    )
    _add_key_value_option(
        parser,
        "--topic",
        "a chain and its topic, in place of the defaults",
        "CHAIN=TOPIC",
    )
    _add_key_value_option(
        parser, "--topic-option", "option of the Kafka connector or the file source"
    )


def _node_options(parser: Parser, required: bool = False) -> None:
    _add_key_value_option(
        parser,
        "--node",
        "fetch a chain's blocks from here",
        "CHAIN=URL",
        required=required,
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="open requests per task",
    )


def _trigger_options(parser: Parser) -> None:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    trigger.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )


def _result_options(parser: Parser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result, instead of a preview"
    )


def build_parser() -> Parser:
    """The parser of all commands. It sets `action` to the chosen command's function."""
    parser = Parser(
        prog="chainloom",
        description="Ingestion, staging and analytics for Ethereum and Base transactions.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *option_sets: Callable[[Parser], None]) -> Parser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in (_location_options, *option_sets):
            add_options(subparser)
        return subparser

    for action in (commands.produce, commands.flow):
        command(action, _topic_options, _node_options, _trigger_options).add_argument(
            "--confirmations",
            type=int,
            default=0,
            help="blocks to stay behind a node's tip",
        )

    load = command(commands.load, _topic_options, _trigger_options)
    load.add_argument(
        "--start", choices=START_POSITIONS, default="latest", help="on first start"
    )
    load.add_argument(
        "--fail-on-data-loss", action="store_true", help="stop at expired messages"
    )
    load.add_argument(
        "--connector", help="append through this Spark connector, such as jdbc"
    )
    _add_key_value_option(load, "--connector-option", "option of that connector")

    live = command(commands.live, _topic_options, _trigger_options)
    live.add_argument("tables", nargs="+", choices=jobs.LIVE_TABLES, metavar="TABLE")
    live.epilog = f"Tables: {', '.join(jobs.LIVE_TABLES)}."

    models = command(commands.models)
    _add_repeatable_option(
        models, "--tolerate", "a check that may fail", metavar="RELATION.CHECK"
    )
    checks = command(commands.checks)
    meaning = "unique or not_null, in place of the usual checks"
    _add_key_value_option(checks, "--check", meaning, "RELATION.COLUMN=CHECK")
    for building in (models, checks):
        building.add_argument(
            "--folder", help="local folder of further models, as .sql files"
        )

    command(commands.marts)

    run = command(commands.run, _result_options)
    names = sorted(jobs.REPORTS | jobs.BUILDS)
    run.add_argument("job", choices=names, metavar="JOB")
    run.epilog = f"Jobs: {', '.join(names)}."

    command(commands.import_history)
    replay = command(commands.replay, _topic_options, _result_options)
    replay.add_argument("--name", help="name of the replay; give it again to resume")
    fetch = command(commands.fetch, _result_options)
    _node_options(fetch, required=True)
    fetch.add_argument(
        "--tasks", type=int, help="tasks that send requests; default: all cores"
    )
    command(commands.backfill, _result_options)
    compact = command(commands.compact, _result_options)
    _add_repeatable_option(
        compact, "--day", "compact only this UTC date", type=date.fromisoformat
    )
    command(commands.superseded)
    return parser
