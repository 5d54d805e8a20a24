"""CLI with one subcommand per query or job. Options are generated from function signatures."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from fractions import Fraction

from cineshard.registry import Query, all_queries
from cineshard.session import start_session
from cineshard.sources.cleaning import LEGACY_RULES, RULES
from cineshard.sources.tables import Tables, read_sites


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _common_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "data", help="the folder that holds the raw or the clean tables"
    )
    add = parser.add_argument_group("options of every command").add_argument
    add("--rows", type=int, default=20, help="how many rows of the result to print")
    add(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--explain",
        action="store_true",
        help="print the result's plan in place of its rows",
    )
    add(
        "--site-rules",
        metavar="PATH",
        help="a Parquet table to use in place of site_rules",
    )
    add(
        "--legacy-cleaning",
        action="store_true",
        help="clean raw lists by the old, lossy rules",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    add(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    default = param.default
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, int | float | Fraction):
        kwargs = {"type": type(default)}
    elif default is None or isinstance(default, str):
        kwargs = {}
    else:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    flag = "--" + param.name.replace("_", "-")
    subparser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cineshard",
        description="Clean, analyse and distribute a cinema chain's data.",
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="COMMAND", title="commands"
    )
    common_parser = _common_options()
    for name, query in all_queries().items():
        description = inspect.getdoc(query).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(query=query)
        for param in _get_query_parameters(query):
            _add_option(subparser, param)
    return parser


def _run(args: argparse.Namespace) -> None:
    spark = start_session(args.master, dict(args.conf))
    sites = read_sites(spark.read.parquet(args.site_rules)) if args.site_rules else None
    rules = LEGACY_RULES if args.legacy_cleaning else RULES
    tables = Tables(spark, args.data.rstrip("/"), design=sites, rules=rules)
    options = {
        param.name: getattr(args, param.name)
        for param in _get_query_parameters(args.query)
    }
    result_df = args.query(spark, tables, **options)
    if args.explain:
        result_df.explain("formatted")
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if not args.explain:
        result_df.show(args.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cineshard").setLevel(logging.INFO)
    try:
        _run(args)
    except (FileExistsError, FileNotFoundError) as error:
        print(f"cineshard: {error}", file=sys.stderr)
        return 1
    return 0
