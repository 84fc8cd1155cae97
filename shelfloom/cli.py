"""Command-line interface for the jobs. Exits with a non-zero status if a job fails."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfloom import schema
from shelfloom.jobs import repair, retire, summaries
from shelfloom.jobs.dashboard import run_dashboard, serve_requests
from shelfloom.jobs.database import open_database_catalog, publish_catalog
from shelfloom.jobs.load import LoadRefused, load_catalog
from shelfloom.jobs.merge import copy_catalog, link_catalog, merge_feeds
from shelfloom.models.embeddings import product_embeddings
from shelfloom.models.nearest import nearest_products
from shelfloom.operators.dump import RECORD_KINDS, classify_lines, number_lines
from shelfloom.operators.lookups import Selector
from shelfloom.operators.quality import broken_rules
from shelfloom.operators.rendering import render_record_lines
from shelfloom.plans.staging import stage
from shelfloom.queries import all_queries
from shelfloom.schema import CATEGORY_FEED, PRODUCT_FEED, REVIEW_FEED, Catalog, Table
from shelfloom.session import build_session
from shelfloom.sources.csv import write_csv
from shelfloom.sources.dump import read_dump, stream_dump, write_records
from shelfloom.sources.jdbc import Database, DatabaseError
from shelfloom.sources.store import NotPublished, TableStore
from shelfloom.sources.tables import SchemaMismatch, open_catalog, read_parquet
from shelfloom.streaming import dump, products, reviews
from shelfloom.streaming.job import StreamJob, stream_feed

log = logging.getLogger("shelfloom")

PASSWORD_VARIABLE = "SHELFLOOM_DB_PASSWORD"

# Self-explanatory errors, such as a missing path, that are logged without a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    DatabaseError,
    FileExistsError,
    LoadRefused,
    NotPublished,
    SchemaMismatch,
)

_FEEDS = (PRODUCT_FEED, CATEGORY_FEED, REVIEW_FEED)

# The streaming feeds and static tables that each feed job reads, in argument order.
_FEED_JOB_INPUTS = {
    reviews.append_reviews: (REVIEW_FEED, schema.PRODUCTS),
    reviews.daily_rating_trend: (REVIEW_FEED, schema.PRODUCTS, schema.REVIEWS),
    reviews.helpful_reviews: (REVIEW_FEED, schema.PRODUCTS, schema.REVIEWS),
    reviews.top_reviewers: (REVIEW_FEED, schema.PRODUCTS),
    reviews.category_helpfulness: (
        REVIEW_FEED,
        schema.PRODUCTS,
        schema.PRODUCT_CATEGORY,
        schema.CATEGORY_HIERARCHY,
    ),
    products.upsert_products: (PRODUCT_FEED,),
    products.reviews_await_product: (REVIEW_FEED, PRODUCT_FEED, schema.PRODUCTS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        return args.run(spark or build_session(f"shelfloom {args.command}"), args) or 0
    except _EXPECTED_ERRORS as error:
        log.error("%s failed: %s", args.command, error)
        return 1


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace a store's catalog with the contents of a text dump."""
    load_catalog(spark, args.input, args.store, strict=args.strict)
    if args.database:
        publish_catalog(
            open_catalog(spark, args.store), _open_database(spark, args.database, args)
        )


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Replace a store's contents with a copy of a catalog."""
    copy_catalog(_open_catalog(spark, args), TableStore(spark, args.store))


def _link(spark: SparkSession, args: Namespace) -> None:
    """Register a folder of <table>.parquet files in a store without copying the data."""
    link_catalog(args.tables, TableStore(spark, args.store))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge batches of feed rows into a store's catalog."""
    merged = merge_feeds(TableStore(spark, args.store), _read_feeds(spark, args))
    log.info("published version %d", merged.version)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Refresh the review summary per product and, given a product feed, the product history."""
    store = TableStore(spark, args.store)
    catalog = _open_catalog(spark, args)
    summaries.refresh_review_summary(store, catalog)
    if args.product_feed:
        feed_df = read_parquet(spark, args.product_feed, PRODUCT_FEED)
        summaries.refresh_product_history(store, catalog.products, feed_df)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Refresh the edition-to-work mapping and each work's reviews."""
    summaries.refresh_works(TableStore(spark, args.store), _open_catalog(spark, args))


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Delete the products that a dump shows as withdrawn, and all rows that reference them."""
    lines = number_lines(
        classify_lines(read_dump(spark, args.input), *retire.REQUIRED_LINE_TYPES)
    )
    snapshot = retire.retire_products(
        TableStore(spark, args.store), retire.find_withdrawn_products(lines)
    )
    log.info("the store is at version %d", snapshot.version)


def _repair_links(spark: SparkSession, args: Namespace) -> None:
    """Backfill a store's missing links from products to their ancestor categories."""
    log.info(
        "added %d links",
        repair.repair_category_links(TableStore(spark, args.store)).count(),
    )


def _worklist(spark: SparkSession, args: Namespace) -> None:
    """Refresh the list of missing products referenced by a dump or the feeds."""
    lines = number_lines(classify_lines(read_dump(spark, args.input), *RECORD_KINDS))
    batch = {
        feed: spark.createDataFrame([], feed.schema) for feed in _FEEDS
    } | _read_feeds(spark, args)
    store = TableStore(spark, args.store)
    catalog = _open_catalog(spark, args)
    missing_df = summaries.refresh_worklist(store, catalog.products, lines, batch)
    log.info("%d products are missing", missing_df.count())


def _export_dump(spark: SparkSession, args: Namespace) -> None:
    """Export a catalog as a text dump."""
    write_records(render_record_lines(_open_catalog(spark, args)), args.output)


def _nearest(spark: SparkSession, args: Namespace) -> None:
    """Export the ten nearest neighbors of each given product (default: all products) as CSV."""
    embeddings = stage(product_embeddings(_open_catalog(spark, args)))
    query_embeddings = (
        embeddings.filter(embeddings.asin.isin(args.asins)) if args.asins else None
    )
    neighbors = nearest_products(embeddings, query_embeddings)
    write_csv(neighbors.orderBy("product_asin", "near_rank"), args.output)


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show a store's version, tables and unused folders."""
    store = TableStore(spark, args.store)
    snapshot = store.published()
    print(f"version {snapshot.version}: {', '.join(sorted(snapshot.tables))}")
    for folder in store.unused_folders():
        print(f"unused {folder}")


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the reports, and print them or export them as CSV."""
    selector = Selector(args.product_asin, args.product_id, args.product_title)
    result = run_dashboard(_open_catalog(spark, args), selector, args.output)
    display_dfs = {} if args.output else dict(result.reports)
    if selector and result.asin is None:
        display_dfs = {
            "matching products": result.matches.orderBy("asin"),
            **display_dfs,
        }
    for name, df in display_dfs.items():
        print(name)
        df.show(args.rows, truncate=False)


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Export the reports for a table of product lookup requests."""
    requests = read_parquet(spark, args.requests, schema.PRODUCT_LOOKUPS)
    resolved_df, _ = serve_requests(_open_catalog(spark, args), requests, args.output)
    resolved_df.groupBy("outcome").count().show()


def _audit(spark: SparkSession, args: Namespace) -> int:
    """Validate a catalog's key and check constraints, failing on any violation."""
    violations = broken_rules(_open_catalog(spark, args))
    for message in violations:
        log.error(message)
    return 1 if violations else 0


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the six catalog tables in a relational database."""
    database = _open_database(spark, args.database, args)
    quarantine = TableStore(spark, args.quarantine) if args.quarantine else None
    publish_catalog(_open_catalog(spark, args), database, quarantine)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed queries, and print or write its result."""
    result = all_queries()[args.name](spark, args.tables)
    if args.csv:
        write_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.rows, truncate=False)


def _stream_dump(spark: SparkSession, args: Namespace) -> None:
    """Load dump files into a store as they arrive."""
    files = stream_dump(spark, args.input, files_per_batch=args.files_per_batch)
    _run_streaming_job(spark, dump.load_dump(files), args)


def _stream_feeds(spark: SparkSession, args: Namespace) -> None:
    def read_input(table: Table) -> DataFrame:
        if table in _FEEDS:
            return stream_feed(
                spark, getattr(args, table.name), table, args.files_per_batch
            )
        return _open_catalog(spark, args).read(table)

    _run_streaming_job(
        spark, args.job(*map(read_input, _FEED_JOB_INPUTS[args.job])), args
    )


def _run_streaming_job(spark: SparkSession, job: StreamJob, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(TableStore(spark, args.store), **trigger).awaitTermination()


def _read_feeds(spark: SparkSession, args: Namespace) -> dict[Table, DataFrame]:
    paths = {feed: getattr(args, feed.name) for feed in _FEEDS}
    return {
        feed: read_parquet(spark, path, feed) for feed, path in paths.items() if path
    }


def _open_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    if args.catalog.startswith("jdbc:"):
        return open_database_catalog(_open_database(spark, args.catalog, args))
    return open_catalog(spark, args.catalog)


def _open_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    credentials = {"user": args.db_user, "password": os.environ.get(PASSWORD_VARIABLE)}
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )


def _shared_option(name: str, **kwargs) -> ArgumentParser:
    """Build a parent parser for an option shared by several commands."""
    parent = ArgumentParser(add_help=False)
    parent.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    return parent


_CATALOG_OPTION = _shared_option(
    "catalog", required=True, help="a store, a folder of tables, or a JDBC URL"
)
_TABLES_OPTION = _shared_option(
    "tables", required=True, help="the folder that holds the input tables"
)
_STORE_OPTION = _shared_option("store", required=True, help="the folder of the store")
_DUMP_OPTION = _shared_option(
    "input", required=True, help="a dump file, folder or glob"
)
_OUTPUT_OPTION = _shared_option("output", required=True, help="the folder to export to")
_DB_USER_OPTION = _shared_option(
    "db_user", help=f"database user; the password is ${PASSWORD_VARIABLE}"
)
_ROWS_OPTION = _shared_option(
    "rows", type=int, default=200, help="rows to print per result"
)


def _add_command(
    subparsers, name: str, handler: Callable, *options: ArgumentParser
) -> ArgumentParser:
    subparser = subparsers.add_parser(
        name, parents=options, help=handler.__doc__, description=handler.__doc__
    )
    subparser.set_defaults(run=handler)
    return subparser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_write_commands(subparsers)
    _add_read_commands(subparsers)
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a store's tables current as files arrive."
    )
    _add_streaming_commands(stream_parser.add_subparsers(required=True))
    return parser


def _add_write_commands(subparsers) -> None:
    load_parser = _add_command(
        subparsers, "load", _load, _DUMP_OPTION, _STORE_OPTION, _DB_USER_OPTION
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse a dump that has any fault"
    )
    load_parser.add_argument(
        "--database", help="a JDBC URL to publish the loaded tables to as well"
    )

    feed_options = {
        feed: _shared_option(feed.name, help="a Parquet file or folder")
        for feed in _FEEDS
    }
    _add_command(
        subparsers, "copy", _copy, _CATALOG_OPTION, _DB_USER_OPTION, _STORE_OPTION
    )
    _add_command(subparsers, "link", _link, _TABLES_OPTION, _STORE_OPTION)
    _add_command(subparsers, "merge", _merge, _STORE_OPTION, *feed_options.values())
    _add_command(
        subparsers,
        "summarize",
        _summarize,
        _CATALOG_OPTION,
        _DB_USER_OPTION,
        _STORE_OPTION,
        feed_options[PRODUCT_FEED],
    )
    _add_command(
        subparsers,
        "consolidate",
        _consolidate,
        _CATALOG_OPTION,
        _DB_USER_OPTION,
        _STORE_OPTION,
    )
    _add_command(subparsers, "retire", _retire, _DUMP_OPTION, _STORE_OPTION)
    _add_command(subparsers, "repair_links", _repair_links, _STORE_OPTION)
    _add_command(
        subparsers,
        "worklist",
        _worklist,
        _CATALOG_OPTION,
        _DB_USER_OPTION,
        _DUMP_OPTION,
        _STORE_OPTION,
        *feed_options.values(),
    )

    publish_parser = _add_command(
        subparsers, "publish", _publish, _CATALOG_OPTION, _DB_USER_OPTION
    )
    publish_parser.add_argument(
        "--database", required=True, help="the JDBC URL to write to"
    )
    publish_parser.add_argument(
        "--quarantine", help="a store for rows that break a rule; else they fail"
    )


def _add_read_commands(subparsers) -> None:
    dashboard_parser = _add_command(
        subparsers,
        "dashboard",
        _dashboard,
        _CATALOG_OPTION,
        _DB_USER_OPTION,
        _ROWS_OPTION,
    )
    selector_group = dashboard_parser.add_mutually_exclusive_group()
    selector_group.add_argument("--product-asin")
    selector_group.add_argument("--product-id", type=int)
    selector_group.add_argument(
        "--product-title", help="a piece of the title; %% and _ are wildcards"
    )
    dashboard_parser.add_argument(
        "--output", help="the folder to export to, instead of printing"
    )

    serve_parser = _add_command(
        subparsers, "serve", _serve, _CATALOG_OPTION, _DB_USER_OPTION, _OUTPUT_OPTION
    )
    serve_parser.add_argument(
        "--requests", required=True, help="a Parquet table of lookups"
    )

    nearest_parser = _add_command(
        subparsers,
        "nearest",
        _nearest,
        _CATALOG_OPTION,
        _DB_USER_OPTION,
        _OUTPUT_OPTION,
    )
    nearest_parser.add_argument("asins", nargs="*", metavar="asin")

    _add_command(
        subparsers,
        "export_dump",
        _export_dump,
        _CATALOG_OPTION,
        _DB_USER_OPTION,
        _OUTPUT_OPTION,
    )
    _add_command(subparsers, "audit", _audit, _CATALOG_OPTION, _DB_USER_OPTION)
    _add_command(subparsers, "status", _status, _STORE_OPTION)

    subparsers.add_parser("list", help="Name every query and say what it returns.")
    query_parser = _add_command(
        subparsers, "query", _query, _TABLES_OPTION, _ROWS_OPTION
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    output_group = query_parser.add_mutually_exclusive_group()
    output_group.add_argument("--csv", help="the folder to export to")
    output_group.add_argument("--parquet", help="a new folder to write to")


def _add_streaming_commands(subparsers) -> None:
    shared_options = [
        _STORE_OPTION,
        _shared_option(
            "every", help="keep running at this interval, such as '1 minute'"
        ),
        _shared_option("files_per_batch", type=int),
    ]
    load_parser = _add_command(subparsers, "load_dump", _stream_dump, *shared_options)
    load_parser.add_argument("--input", required=True, help="the folder to watch")
    for job, inputs in _FEED_JOB_INPUTS.items():
        feeds = [table for table in inputs if table in _FEEDS]
        options = [
            _shared_option(feed.name, required=True, help="the folder to watch")
            for feed in feeds
        ]
        if len(feeds) < len(inputs):
            options += [_CATALOG_OPTION, _DB_USER_OPTION]
        help_text = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, parents=[*shared_options, *options], help=help_text
        )
        subparser.set_defaults(run=_stream_feeds, job=job)
