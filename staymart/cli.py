"""Warehouse loads, market analyses and price models for short-term-rental data."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staymart.catalogue import QUERIES
from staymart.plans.cities import run_cities
from staymart.plans.job import STAGES, run_dataset, run_stage
from staymart.plans.reports import REPORTS
from staymart.plans.stages import Stages
from staymart.plans.warehouse import Warehouse
from staymart.session import build_session
from staymart.sources.datasets import Registry, UnknownDatasetError
from staymart.sources.tables import read_tables, write_table
from staymart.streaming.feeds import Feed
from staymart.streaming.jobs import JOBS


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _load_registry(options: argparse.Namespace) -> Registry:
    return Registry.from_toml(options.registry.read_text(encoding="utf-8"))


def _show_result(
    result: DataFrame, options: argparse.Namespace, table_name: str
) -> None:
    if options.output:
        result = write_table(result, options.output, table_name)
    result.show(options.rows, truncate=40)


def _run_job(options: argparse.Namespace) -> None:
    """Run the warehouse job, or a single stage, for a registered dataset."""
    registry = _load_registry(options)
    if options.stage:
        run_stage(_create_session(options), registry, options.dataset, options.stage)
    else:
        run_dataset(_create_session(options), registry, options.dataset)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    dataset = _load_registry(options)[options.dataset]
    return Stages(_create_session(options), dataset.output).warehouse


def _run_report(options: argparse.Namespace) -> None:
    """Run a standard report over a dataset's stored star schema."""
    _show_result(
        REPORTS[options.name](_open_warehouse(options).star()), options, options.name
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run SQL over a dataset's stored star schema and load history."""
    warehouse = _open_warehouse(options)
    try:
        result = warehouse.sql(options.sql)
    except AnalysisException as error:
        raise ValueError(str(error).strip().splitlines()[0]) from error
    _show_result(result, options, "sql_result")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = QUERIES[options.name]
    cli_args = {
        "output": options.output,
        "scrape_date": options.scrape_date,
        "model": options.model,
    }
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in cli_args.items()
        if value and name in query_params
    }
    _show_result(
        query(_create_session(options), options.tables, **kwargs), options, options.name
    )


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _process_cities(options: argparse.Namespace) -> None:
    """Clean and enrich each registered city in a folder of tables independently."""
    table_names = ("city_registry", "listings_detailed", "reviews")
    tables = read_tables(_create_session(options), options.tables, *table_names)
    run_cities(*tables, options.output, options.city)


def _run_stream(options: argparse.Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a folder."""
    job = JOBS[options.job](_create_session(options), options.output)
    job.run(Feed(options.inbox, options.files_per_batch, options.interval))
    if options.rows:
        job.read().show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staymart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    def add_dataset_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("dataset", help="its key in the registry")
        subparser.add_argument("--registry", type=Path, default=Path("datasets.toml"))

    def add_output_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--output", help="a folder in which to store the whole result"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )

    run = add_command("run", _run_job)
    add_dataset_arguments(run)
    run.add_argument("--stage", choices=STAGES)

    report = add_command("report", _run_report)
    add_dataset_arguments(report)
    report.add_argument("name", choices=REPORTS)
    add_output_arguments(report)

    sql = add_command("sql", _run_sql)
    add_dataset_arguments(sql)
    sql.add_argument("sql")
    add_output_arguments(sql)

    add_command("list", _list_queries)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--tables", required=True, help="a folder of <table>.parquet")
    query.add_argument(
        "--scrape-date", type=date.fromisoformat, help="the day that ages run to"
    )
    query.add_argument(
        "--model", help="the output folder of a price_model_run, to save a fit"
    )
    add_output_arguments(query)

    cities = add_command("cities", _process_cities)
    cities.add_argument("--tables", required=True, help="a folder of <table>.parquet")
    cities.add_argument("--output", required=True)
    cities.add_argument(
        "--city", action="append", help="run only this city; can be repeated"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )
    stream.add_argument(
        "--rows", type=int, help="print this many rows of the table at the end"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    try:
        options.action(options)
    except (UnknownDatasetError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"staymart: {error}\n")
