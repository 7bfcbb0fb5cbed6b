"""Run the warehouse jobs from the command line.

A store is a directory or a JDBC URL. Database credentials are read from the environment variables
COURTSTAR_DB_USER and COURTSTAR_DB_PASSWORD, which keeps them out of process lists and logs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtstar.catalogue import get_all_queries
from courtstar.models import STAR_MODEL
from courtstar.plans.database_reload import reload_tables
from courtstar.plans.export import export_new_facts
from courtstar.plans.preprocess import preprocess_files, read_cleaned_file
from courtstar.plans.relational_load import load_relational
from courtstar.plans.star_load import load_star
from courtstar.plans.transfer import on_cluster
from courtstar.profiling.exact import profile_columns, value_counts
from courtstar.quality.comparison import compare_stars
from courtstar.schemas import COUNTRY_REPLIES
from courtstar.session import get_session
from courtstar.sources.csv_files import read_csv_inferred, write_csv
from courtstar.sources.inputs import create_literal_df
from courtstar.sources.jdbc import Database
from courtstar.sources.scratch import stage
from courtstar.sources.stores import CatalogWarehouse, Store, Warehouse
from courtstar.star.designs import CONFORMED, STRICT
from courtstar.star.extract import extract, preview
from courtstar.star.marts import read_star
from courtstar.updates.increments import load_increment
from courtstar.updates.persons import MERGED_PLAYERS, merge_players, get_merge_log

Arguments = argparse.Namespace

_CREDENTIAL_ENV_VARS = {
    "user": "COURTSTAR_DB_USER",
    "password": "COURTSTAR_DB_PASSWORD",
}


def open_store(spark: SparkSession, location: str, catalog: str | None = None) -> Store:
    """Open a JDBC or directory store. A directory's tables can be registered in a ``catalog``."""
    if location.startswith("jdbc:"):
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return Database(spark, location, credentials)
    return open_folder(spark, location, catalog)


def open_folder(
    spark: SparkSession, path: str, catalog: str | None = None
) -> Warehouse:
    """Open a file-based warehouse, for jobs that do not support a database."""
    return CatalogWarehouse(spark, path, catalog) if catalog else Warehouse(spark, path)


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile the columns of any CSV file."""
    df = stage(read_csv_inferred(spark, args.csv)).rows
    return value_counts(df) if args.values else profile_columns(df)


def _preprocess(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean a raw match CSV and write it as an 80/20 split."""
    splits = preprocess_files(
        spark, args.raw_csv, args.places_csv, args.codes_csv, args.target
    )
    return splits.summary(spark)


def _load_relational(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the five relational tables with data from a cleaned CSV."""
    responses = create_literal_df(spark, [], COUNTRY_REPLIES)
    if args.replies:
        responses = spark.read.schema(COUNTRY_REPLIES).parquet(args.replies)
    cleaned = read_cleaned_file(spark, args.cleaned_csv)
    return load_relational(
        cleaned, responses, open_store(spark, args.store), args.findings
    )


def _load_star(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the star schema from the relational tables and, optionally, a cleaned CSV."""
    source = open_store(spark, args.relational)
    target = open_store(spark, args.star, args.catalog)
    design = STRICT if args.strict else CONFORMED
    return load_star(spark, source, args.cleaned_csv, target, design, args.progress)


def _load_increment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally load a cleaned CSV into a file-based star schema, exactly once."""
    return load_increment(open_folder(spark, args.star, args.catalog), args.cleaned_csv)


def _merge_players(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge duplicate players using a Parquet table that maps player_id to person_id."""
    star = open_folder(spark, args.star, args.catalog)
    id_mapping = spark.read.parquet(args.persons).select("player_id", "person_id")
    merge_players(star, id_mapping.dropna().distinct())
    return get_merge_log(star).read(MERGED_PLAYERS)


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the contents of two star schemas and write the differences."""
    old, new = (
        on_cluster(open_store(spark, star), STAR_MODEL) for star in (args.old, args.new)
    )
    return compare_stars(old, new, args.differences)


def _reload_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a star schema into predefined database tables and quarantine rejected rows."""
    star = open_folder(spark, args.star)
    quarantine = open_folder(spark, args.quarantine)
    return reload_tables(star, open_store(spark, args.jdbc_url), quarantine)


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append fact rows added since the last export to a dashboard extract."""
    exported = export_new_facts(
        on_cluster(open_store(spark, args.star), STAR_MODEL), args.folder
    )
    return exported.groupBy("export_no").count().orderBy("export_no")


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Denormalize a star schema into a dashboard extract."""
    return extract(read_star(on_cluster(open_store(spark, args.star), STAR_MODEL)))


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first fact rows of a star schema with dimension keys resolved to names."""
    return preview(read_star(open_store(spark, args.star)))


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    return args.query(
        spark, args.data_dir, **({"target": args.target} if args.target else {})
    )


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder to write the result to, not showing it"
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    parser = argparse.ArgumentParser(prog="courtstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=job.__doc__, parents=[output_parser])
        subparser.set_defaults(job=job)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    profile = add_command("profile", _profile, "csv")
    profile.add_argument(
        "--values", action="store_true", help="list every value with its count"
    )
    add_command(
        "preprocess", _preprocess, "raw_csv", "places_csv", "codes_csv", "target"
    )
    relational = add_command(
        "load-relational", _load_relational, "cleaned_csv", "store"
    )
    relational.add_argument(
        "--replies", help="Parquet table of saved country service replies"
    )
    relational.add_argument(
        "--findings", help="folder for lists of the data problems noticed"
    )
    star = add_command("load-star", _load_star, "relational", "star")
    sources = star.add_mutually_exclusive_group()
    sources.add_argument("--cleaned-csv", help="the second source")
    sources.add_argument(
        "--strict", action="store_true", help="drop facts that miss a dimension"
    )
    star.add_argument("--progress", help="folder from which a failed load is resumed")
    increment = add_command("load-increment", _load_increment, "star", "cleaned_csv")
    merge = add_command("merge-players", _merge_players, "star", "persons")
    for write_command in (star, increment, merge):
        write_command.add_argument(
            "--catalog", help="catalog database in which to list a folder's tables"
        )
    add_command("compare", _compare, "old", "new", "differences")
    add_command("reload-database", _reload_database, "star", "jdbc_url", "quarantine")
    add_command("export", _export, "star", "folder")
    add_command("extract", _extract, "star")
    add_command("preview", _preview, "star")

    queries = commands.add_parser("query", help=_query.__doc__).add_subparsers(
        required=True
    )
    for name, query in get_all_queries().items():
        subparser = queries.add_parser(
            name, help=_get_query_summary(query), parents=[output_parser]
        )
        subparser.set_defaults(job=_query, query=query, target=None)
        subparser.add_argument("data_dir")
        if "target" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--target", help="folder for the tables that the query stores"
            )
    return parser


def _get_query_summary(query: Callable) -> str:
    return inspect.getdoc(query).splitlines()[0].replace("%", "%%")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on any failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtstar").setLevel(logging.INFO)

    result = args.job(get_session(), args)
    if args.output is None:
        result.show(args.rows, truncate=40)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
