"""The command line. Every command prints its job's report as one line of JSON."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession

from eventatlas.catalog import QUERIES
from eventatlas.config import MAP_TOLERANCE, PALETTE, BoundingBox, Scope
from eventatlas.jobs import (
    boundaries,
    clean,
    countries,
    extract,
    index,
    prepare,
    provinces,
    publish,
    refresh,
    revisions,
    sync,
    updates,
)
from eventatlas.plans.cleaning import build_district_index
from eventatlas.session import build_session
from eventatlas.sources import schemas
from eventatlas.sources.archives import read_boundaries
from eventatlas.sources.files import join
from eventatlas.sources.tables import write_table
from eventatlas.streaming import feed, figures
from eventatlas.streaming.runner import LiveTable, read_parquet_stream

FEED_STREAMS = ("raw", "clean", "health")
FIGURE_STREAMS = {
    "index": figures.keep_weekly_index,
    "sliding": figures.keep_sliding_totals,
    "trends": figures.keep_trends,
    "episodes": figures.keep_episodes,
}

_DEFAULT_SCOPE = Scope()
_TABLE_HELP = "Parquet path or table:NAME"


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


OPTIONS = {
    "source": {"required": True, "help": f"the news feed ({_TABLE_HELP})"},
    "raw": {"required": True, "help": f"raw events ({_TABLE_HELP})"},
    "events": {"required": True, "help": f"district-tagged events ({_TABLE_HELP})"},
    "boundaries": {
        "required": True,
        "help": f"districts ({_TABLE_HELP}), or with --layer ZIP files",
    },
    "revised": {
        "required": True,
        "help": f"the new release of the districts ({_TABLE_HELP})",
    },
    "weekly": {"required": True, "help": "the weekly province CSV"},
    "summaries": {"required": True, "help": "the folder that 'prepare' filled"},
    "archives": {
        "required": True,
        "help": "a table of archives, or with --layer ZIP files",
    },
    "layer": {"help": "the district layer inside each ZIP, such as '*_adm2.shp'"},
    "output": {"required": True, "help": "the folder to write into"},
    "table": {"required": True, "help": "the stored table to keep current"},
    "tolerance": {"type": float, "default": MAP_TOLERANCE, "help": "in degrees"},
    "palette": {"nargs": "+", "default": PALETTE, "help": "the line colours, by rank"},
    "country": {"default": _DEFAULT_SCOPE.country},
    "families": {"nargs": "+", "default": _DEFAULT_SCOPE.families},
    "months": {"type": int, "default": _DEFAULT_SCOPE.months},
    "run-date": {"type": date.fromisoformat, "help": "or else today"},
    "box": {
        "type": float,
        "nargs": 4,
        "default": (),
        "help": "south, north, west and east",
    },
}
SCOPE_OPTIONS = "country families months run-date box"


def _build_scope(args: Namespace) -> Scope:
    return Scope(
        args.country,
        tuple(args.families),
        args.months,
        BoundingBox(*args.box),
        args.run_date,
    )


def _build_live_table(spark: SparkSession, args: Namespace) -> LiveTable:
    if args.kind in FIGURE_STREAMS:
        events = read_parquet_stream(
            spark, args.arrivals, schemas.TAGGED_EVENTS, args.files_per_batch
        )
        return FIGURE_STREAMS[args.kind](events, args.table)
    feed_stream = read_parquet_stream(
        spark, args.arrivals, schemas.NEWS_EVENTS, args.files_per_batch
    )
    if args.kind == "health":
        return feed.keep_feed_health(feed_stream, args.table)
    if args.kind == "raw":
        return feed.keep_raw_events(feed_stream, args.table, _build_scope(args))
    if not args.boundaries:
        raise SystemExit("stream clean needs --boundaries")
    district_index = build_district_index(
        read_boundaries(spark, args.boundaries, args.layer)
    )
    return feed.keep_clean_events(
        feed_stream, args.table, _build_scope(args), district_index
    )


def _run_stream(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    query = _build_live_table(spark, args).start(args.every)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _run_query(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    return write_table(
        QUERIES[args.name](spark, args.data), join(args.output, args.name)
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its (spark, args) handler."""
    parser = ArgumentParser(prog="eventatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, options: str, handler: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "refresh",
        "run the whole chain, or carry on after a stop",
        f"source boundaries layer output palette {SCOPE_OPTIONS}",
        lambda s, a: refresh.run_refresh(
            s,
            a.source,
            a.boundaries,
            a.output,
            _build_scope(a),
            a.only,
            a.layer,
            a.palette,
        ),
    ).add_argument("--only", choices=refresh.STAGES, help="run this stage alone")
    add_command(
        "validate",
        "split the feed into accepted and quarantined rows",
        f"source output {SCOPE_OPTIONS}",
        lambda s, a: extract.run_validate(s, a.source, a.output, _build_scope(a)),
    )
    add_command(
        "sample",
        "profile up to 500 matching events of the last seven days",
        f"source {SCOPE_OPTIONS}",
        lambda s, a: extract.run_sample(s, a.source, _build_scope(a))[1],
    )
    add_command(
        "extract",
        "pull the raw event table from the feed",
        f"source output {SCOPE_OPTIONS}",
        lambda s, a: extract.run_extract(s, a.source, a.output, _build_scope(a)),
    )
    add_command(
        "clean",
        "deduplicate raw events and assign their districts",
        "raw boundaries layer output box",
        lambda s, a: clean.run_clean(
            s, a.raw, a.boundaries, a.output, BoundingBox(*a.box), a.layer
        ),
    )
    add_command(
        "index",
        "write the weekly province index",
        "events output",
        lambda s, a: index.run_index(s, a.events, a.output),
    )
    add_command(
        "trend",
        "write the table behind the national trend chart",
        "weekly output",
        lambda s, a: index.run_trend(s, a.weekly, a.output),
    )
    add_command(
        "matrix",
        "write the week-by-province intensity matrix",
        "events output",
        lambda s, a: index.run_matrix(s, a.events, a.output),
    )
    add_command(
        "prepare",
        "write the dashboard's summary tables and district map",
        "events weekly boundaries layer output",
        lambda s, a: prepare.run_prepare(
            s, a.events, a.weekly, a.boundaries, a.output, a.layer
        ),
    )
    add_command(
        "publish",
        "write the dashboard's JSON documents",
        "events summaries output families palette",
        lambda s, a: publish.run_publish(
            s, a.events, a.summaries, a.output, a.families, a.lookups, a.palette
        ),
    ).add_argument(
        "--lookups", action="store_true", help="add a map lookup for each family"
    )
    add_command(
        "countries",
        "write a whole dashboard for every country that the archives cover",
        f"source archives layer output palette {SCOPE_OPTIONS}",
        lambda s, a: countries.run_countries(
            s, a.source, a.archives, a.output, _build_scope(a), a.layer, a.palette
        ),
    )
    add_command(
        "provinces",
        "dissolve the districts into a map of the provinces",
        "boundaries layer output",
        lambda s, a: provinces.run_provinces(s, a.boundaries, a.output, a.layer)[1],
    )
    add_command(
        "rebase",
        "share the history of old districts out among those of a new release",
        "events boundaries revised output",
        lambda s, a: revisions.run_rebase(
            s, a.events, a.boundaries, a.revised, a.output
        ),
    )
    add_command(
        "reassign",
        "bring a stored clean table in line with a new release of the districts",
        "table boundaries revised",
        lambda s, a: revisions.run_reassign(s, a.table, a.boundaries, a.revised),
    )
    add_command(
        "sync",
        "make a stored clean table equal a full pull that has no ids",
        "raw boundaries layer table box",
        lambda s, a: sync.run_sync(
            s, a.raw, a.boundaries, a.table, BoundingBox(*a.box), a.layer
        )[1],
    )
    add_command(
        "ingest-boundaries",
        "load zipped shapefiles into a boundary table",
        "archives layer output",
        lambda s, a: boundaries.run_ingest(s, a.archives, a.output, a.layer),
    )
    add_command(
        "export-boundaries",
        "convert zipped shapefiles into light GeoJSON maps",
        "archives layer output tolerance",
        lambda s, a: boundaries.run_export(
            s, a.archives, a.output, a.layer, a.tolerance
        ),
    )
    add_command(
        "update-raw",
        "add new arrivals to a stored raw table and expire old days",
        f"source table {SCOPE_OPTIONS}",
        lambda s, a: updates.run_update_raw(
            s, a.source, a.table, _build_scope(a), a.arrived_before
        ),
    ).add_argument(
        "--arrived-before",
        type=_parse_timestamp,
        help="up to when the feed is complete (UTC)",
    )
    add_command(
        "update-clean",
        "merge raw events into a stored clean table",
        "raw boundaries layer table box",
        lambda s, a: updates.run_update_clean(
            s, a.raw, a.boundaries, a.table, BoundingBox(*a.box), a.layer
        ),
    )
    add_command(
        "update-index",
        "add a batch of district-tagged events to a stored weekly index",
        "events table",
        lambda s, a: updates.run_update_index(s, a.events, a.table, a.batch),
    ).add_argument(
        "--batch", required=True, help="a name; each name is merged only once"
    )
    add_command(
        "update-boundaries",
        "merge new releases into a stored table of current boundaries",
        "archives layer table",
        lambda s, a: updates.run_update_boundaries(s, a.archives, a.table, a.layer),
    )

    stream_parser = add_command(
        "stream",
        "update a table from new files",
        f"table layer {SCOPE_OPTIONS}",
        _run_stream,
    )
    stream_parser.add_argument("kind", choices=[*FEED_STREAMS, *FIGURE_STREAMS])
    stream_parser.add_argument(
        "--arrivals", required=True, help="the folder where Parquet files appear"
    )
    stream_parser.add_argument(
        "--boundaries", help=f"for 'clean': district boundaries ({_TABLE_HELP})"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help="such as '15 minutes'; by default, stop once caught up"
    )

    query_parser = add_command(
        "query", "write a named query's result as Parquet", "output", _run_query
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the standard tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the session configured by spark-submit, or on a local session."""
    args = build_parser().parse_args(argv)
    print(json.dumps(args.run(build_session(), args), default=str, ensure_ascii=False))
