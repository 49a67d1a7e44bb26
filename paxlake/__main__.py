"""Command-line interface: ``python -m paxlake run | compact | erase | superseded | query | list``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from paxlake.catalog import discover_queries
from paxlake.functions.times import parse_day
from paxlake.plans import end_to_end
from paxlake.plans.erasure import erase_customers
from paxlake.plans.gold import GoldRules
from paxlake.plans.layers import FeedFormat, Lake, compact_layer
from paxlake.plans.reports import REPORTS
from paxlake.schema import BOOKING_SCHEMA, HOME_AIRLINE, HOME_COUNTRY, HOME_ZONE
from paxlake.session import build_session
from paxlake.sources.bookings import infer_schema
from paxlake.sources.parquet_table import TARGET_FILE_BYTES
from paxlake.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paxlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def _resolve_gold_rules(options: argparse.Namespace) -> GoldRules:
    date_range = map(parse_day, (options.start_date, options.end_date))
    rules = GoldRules(
        *date_range, airline=options.airline, country=options.country, zone=options.zone
    )
    return rules.corrected() if options.corrected else rules


def _run_pipeline(options: argparse.Namespace) -> None:
    date_range = (options.start_date, options.end_date)
    rules = _resolve_gold_rules(options)
    spark = build_session()
    schema = (
        infer_schema(spark, options.input) if options.infer_schema else BOOKING_SCHEMA
    )
    feed = FeedFormat(
        schema,
        options.passenger_spec,
        options.flight_spec,
        options.airport_spec,
        options.keep_unlisted,
    )
    uris = (options.input, options.airports, options.output)
    for name in end_to_end.run(
        spark, *uris, *date_range, rules, options.reports, feed, options.incremental
    ):
        print(Lake(spark, options.output).report_uri(name))


def _compact_history(options: argparse.Namespace) -> None:
    lake = Lake(build_session(), options.lake)
    compact_layer(lake.spark, lake.silver_uri, options.target_mb << 20)
    lake.bronze_history.compact(options.target_mb << 20)


def _erase_customers(options: argparse.Namespace) -> None:
    rules = _resolve_gold_rules(options)
    lake = Lake(build_session(), options.lake)
    customers, airports = (
        read_table(lake.spark, uri) for uri in (options.customers, lake.airports_uri)
    )
    for uri in erase_customers(lake, customers, airports, rules):
        print(uri)


def _list_superseded(options: argparse.Namespace) -> None:
    for uri in Lake(build_session(), options.lake).superseded():
        print(uri)


def _run_query(options: argparse.Namespace) -> None:
    queries = discover_queries()
    if options.name not in queries:
        raise ValueError(f"there is no query {options.name!r}; 'list' shows them all")
    result = queries[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _load_json_file(path: str) -> dict | list:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paxlake", description="Airline booking analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_run_options(
        subparsers.add_parser(
            "run",
            help="load booking files into a lake and publish gold and the reports",
        )
    )

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of a lake's history"
    )
    compact_parser.set_defaults(command=_compact_history)
    compact_parser.add_argument("lake", metavar="URI")
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="default: %(default)s",
    )

    erase_parser = subparsers.add_parser(
        "erase",
        help="erase customers from a lake, and list the old files left to remove",
    )
    erase_parser.set_defaults(command=_erase_customers)
    erase_parser.add_argument("lake", metavar="URI")
    erase_parser.add_argument(
        "--customers",
        required=True,
        metavar="URI",
        help="Parquet table with a column crid",
    )
    _add_gold_options(erase_parser)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the replaced files of a lake that may be removed"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    superseded_parser.add_argument("lake", metavar="URI")

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a lake or a dataset folder"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="URI",
        help="root folder of a lake, or a dataset folder",
    )
    query_parser.add_argument(
        "--output",
        metavar="URI",
        help="new folder for the result; without it a preview is shown",
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_gold_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("what gold holds")
    group.add_argument(
        "--start-date",
        required=True,
        metavar="YYYY-MM-DD",
        help="first day of booking events",
    )
    group.add_argument(
        "--end-date",
        required=True,
        metavar="YYYY-MM-DD",
        help="events count until this day starts",
    )
    group.add_argument(
        "--airline",
        default=HOME_AIRLINE,
        help="operating airline (default: %(default)s)",
    )
    group.add_argument(
        "--country",
        default=HOME_COUNTRY,
        help="country of origin (default: %(default)s)",
    )
    group.add_argument(
        "--zone",
        default=HOME_ZONE,
        help="clock for weekdays and seasons (default: %(default)s)",
    )
    group.add_argument(
        "--corrected",
        action="store_true",
        help="count the whole end day, keep passengers without a crid apart, and drop handed-over legs",
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_pipeline, **FeedFormat()._asdict())
    parser.add_argument(
        "--input", required=True, metavar="URI", help="folder of *.json booking files"
    )
    parser.add_argument(
        "--airports", required=True, metavar="URI", help="headerless airport file"
    )
    parser.add_argument(
        "--output", required=True, metavar="URI", help="root folder of the lake"
    )
    parser.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=[*REPORTS],
        metavar="NAME",
        help="default: all",
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="same results, without rewriting the history",
    )
    _add_gold_options(parser)

    group = parser.add_argument_group("how the files are read")
    group.add_argument(
        "--keep-unlisted",
        action="store_true",
        help="also keep each line and travel record as JSON text",
    )
    group.add_argument(
        "--infer-schema",
        action="store_true",
        help="make columns of unlisted fields; costs a scan",
    )
    group.add_argument(
        "--passenger-spec",
        type=_load_json_file,
        metavar="FILE",
        help="transform spec for passenger rows",
    )
    group.add_argument(
        "--flight-spec",
        type=_load_json_file,
        metavar="FILE",
        help="transform spec for flight rows",
    )
    group.add_argument(
        "--airport-spec",
        type=_load_json_file,
        metavar="FILE",
        help="names and types of the airport columns",
    )


if __name__ == "__main__":
    main()
