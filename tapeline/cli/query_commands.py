"""CLI commands for listing and running the built-in queries."""

from __future__ import annotations

from tapeline.cli import options as opt
from tapeline.cli.options import CommandRegistry, Options, option, path
from tapeline.plans.catalog import QUERIES, describe_query
from tapeline.sources.capture import TableLayout

COMMANDS = CommandRegistry()

# Maps each input table to the CLI option that overrides its path.
_TABLE_OPTIONS = {
    "trade_feed": "feed",
    "topic_messages": "messages",
    "bronze_trades": "bronze",
    "silver_trades": "silver",
    "reject_log": "rejects",
    "trade_schemas": "registry",
    "listed_symbols": "symbols",
}


@COMMANDS.add()
def queries(given: Options) -> None:
    """List the built-in queries with their descriptions."""
    width = max(map(len, QUERIES))
    for name, query_fn in sorted(QUERIES.items()):
        print(f"{name:{width}}  {describe_query(query_fn)}")


@COMMANDS.add(
    option("name", "see the command queries", choices=sorted(QUERIES), metavar="NAME"),
    path(
        "--data-dir",
        "a folder with input tables, each as <name>.parquet",
        required=False,
    ),
    *(
        path(f"--{flag}", f"the table {name}", False)
        for name, flag in _TABLE_OPTIONS.items()
    ),
    opt.FORMAT,
    path(
        "--output",
        "write the result here as Parquet instead of printing it",
        required=False,
    ),
    option("--rows", "how many to print", type=int, default=20),
)
def query(given: Options) -> None:
    """Run a built-in query."""
    args = given.args
    paths = {
        name: vars(args)[flag]
        for name, flag in _TABLE_OPTIONS.items()
        if vars(args)[flag]
    }
    result_df = QUERIES[args.name](
        given.spark, TableLayout(args.data_dir, paths, args.format)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
