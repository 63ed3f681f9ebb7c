"""Command-line interface for scheduled and manual jobs."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from papertrends.plans import (
    keyword_upkeep,
    loading,
    maintenance,
    merging,
    report,
    schedule,
    space,
    standings,
    weekly,
)
from papertrends.plans.paper_index import PAPER_INDEX, PaperIndex
from papertrends.queries import catalogue
from papertrends.session import build_session
from papertrends.sources.inventory import compute_disk_usage, traces
from papertrends.sources.responses import read_responses, save_responses
from papertrends.sources.store import PUBLICATION_TABLES, Store, Table
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, qualify_path, save_result

Options = argparse.Namespace

_ALL_TABLES = (*PUBLICATION_TABLES, loading.LANGUAGE_PROFILE)


def import_old_store(spark: SparkSession, options: Options) -> None:
    """Create the store and populate it from the stored_* input tables."""
    tables = InputTables(spark, options.input).stored()
    loading.import_tables(Store(spark, options.store).open(), tables)


def run_week(spark: SparkSession, options: Options) -> DataFrame:
    """Load one week's pages from both sources and compute its keyword counts."""
    inputs = InputTables(spark, options.input)
    return weekly.run_week(options.date, options.store, inputs.pages, inputs.stop_words)


def catch_up(spark: SparkSession, options: Options) -> None:
    """Process every week with pages that this command hasn't loaded yet."""
    inputs = InputTables(spark, options.input)
    pages = (
        read_responses(spark, options.responses) if options.responses else inputs.pages
    )
    labelled_titles = inputs.labelled_titles if options.learned else None
    stop_words = inputs.stop_words
    store = Store(spark, options.store, _ALL_TABLES).open()
    source_path = qualify_path(spark, options.responses or options.input)
    weekly.resume_catch_up(store, source_path, pages, stop_words, labelled_titles)


def save_pages(spark: SparkSession, options: Options) -> None:
    """Export response bodies from the page tables to files, skipping those already saved."""
    print(
        save_responses(InputTables(spark, options.input).pages, options.to), "new files"
    )


def run_responses(spark: SparkSession, options: Options) -> DataFrame:
    """Process all weeks of saved responses with a trained language detector; report per record."""
    inputs = InputTables(spark, options.input)
    stop_words = inputs.stop_words
    labelled_titles = inputs.labelled_titles
    return weekly.run_saved_responses(
        spark, options.folder, options.store, stop_words, labelled_titles
    )


def plan(spark: SparkSession, options: Options) -> DataFrame:
    """List the due weeks that still need fetching, loading or keyword counts."""
    inputs = InputTables(spark, options.input)
    store = _open_existing_store(spark, options)
    runs = schedule.due_runs(spark, options.start, options.today)
    stored_dfs = store.read("paper"), store.read("keyword")
    with Staging(spark) as staging:
        plan_df = schedule.plan_runs(
            runs, inputs.pages, *stored_dfs, inputs.stop_words, staging
        )
        pending_df = save_result(
            plan_df.where("needs_fetch OR needs_keywords"), "run-plan"
        )
    return pending_df.orderBy("week_start_date", "api_name")


def backfill(spark: SparkSession, options: Options) -> None:
    """Backfill keyword counts for weeks that have papers but no keywords."""
    store = _open_existing_store(spark, options)
    stop_words = InputTables(spark, options.input).stop_words
    keyword_upkeep.backfill_keywords(store, store.read("paper"), stop_words)


def delete(spark: SparkSession, options: Options) -> None:
    """Delete the papers listed in paper_removals, with their authors and journals."""
    requests = InputTables(spark, options.input).removals
    store = _open_existing_store(spark, options)
    if options.follow_merges and merging.PAPER_ALIAS.name in store.tables:
        requests = merging.with_current_keys(store, requests)
    maintenance.delete_papers(store, requests)


def find_traces(spark: SparkSession, options: Options) -> DataFrame:
    """Show the folders that still contain rows for the papers listed in paper_removals."""
    return traces(
        _open_existing_store(spark, options), InputTables(spark, options.input).removals
    )


def leaders(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh author and journal rankings for changed months, then show all months."""
    return standings.leaders(
        _open_existing_store(spark, options, standings.MONTHLY_LEADER)
    )


def merge(spark: SparkSession, options: Options) -> None:
    """Merge duplicate records into one paper per work, keeping the old keys in paper_alias."""
    merging.merge_duplicates(_open_existing_store(spark, options, merging.PAPER_ALIAS))


def index(spark: SparkSession, options: Options) -> None:
    """Index the stored keys and titles. Subsequent loads use and update the index."""
    PaperIndex(_open_existing_store(spark, options, PAPER_INDEX))


def compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files left by incremental loads."""
    space.compact(spark, _open_existing_store(spark, options).location)


def usage(spark: SparkSession, options: Options) -> DataFrame:
    """Show each table's files, bytes and rows on disk, and how many of them are obsolete."""
    return compute_disk_usage(_open_existing_store(spark, options))


def reset(spark: SparkSession, options: Options) -> None:
    """Empty the store and drop its tables so that it can be rebuilt from scratch."""
    Store(spark, options.store, _ALL_TABLES).drop()


def list_obsolete(spark: SparkSession, options: Options) -> None:
    """Print the folders of deleted, superseded or orphaned rows, which are safe to remove."""
    for folder in _open_existing_store(spark, options).obsolete_folders():
        print(folder)


def write_report(spark: SparkSession, options: Options) -> None:
    """Write the weekly report data."""
    report.write_report(spark, _open_existing_store(spark, options).views(), options.to)


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL against the paper, author, journal and keyword views, or any other table."""
    store = _open_existing_store(spark, options)
    report.register_views(
        {name: store.read(name).drop("version", "seq") for name in store.tables}
    )
    return spark.sql(options.statement)


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on the input tables."""
    return catalogue()[options.name](spark, options.input)


def _open_existing_store(
    spark: SparkSession, options: Options, *extra_tables: Table
) -> Store:
    try:
        return Store.existing(
            spark, options.store, [*PUBLICATION_TABLES, *extra_tables]
        )
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from None


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--input": {"required": True, "help": "folder of the input tables"},
        "--store": {"required": True, "help": "location of the store"},
        "--date": {
            "required": True,
            "type": date.fromisoformat,
            "help": "any day of the week",
        },
        "--responses": {
            "help": "folder of saved responses, to read instead of the page tables"
        },
        "--learned": {
            "action": "store_true",
            "help": "detect languages by labelled_titles",
        },
        "--start": {
            "required": True,
            "type": date.fromisoformat,
            "help": "first day to cover",
        },
        "--today": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "day to plan for",
        },
        "--follow-merges": {
            "action": "store_true",
            "help": "let merged keys name their paper",
        },
        "--to": {"required": True, "help": "folder to write to"},
        "folder": {"help": "folder of saved responses"},
        "--output": {
            "help": "new folder for the result as Parquet, instead of showing its start"
        },
        "statement": {"help": "a SELECT statement"},
        "name": {
            "choices": sorted(catalogue()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
    }
    commands: dict[str, tuple[Callable, list[str]]] = {
        "import": (import_old_store, ["--input", "--store"]),
        "run-week": (run_week, ["--date", "--input", "--store", "--output"]),
        "catch-up": (catch_up, ["--input", "--store", "--responses", "--learned"]),
        "save-pages": (save_pages, ["--input", "--to"]),
        "run-responses": (run_responses, ["folder", "--input", "--store", "--output"]),
        "plan": (plan, ["--start", "--today", "--input", "--store", "--output"]),
        "backfill": (backfill, ["--input", "--store"]),
        "delete": (delete, ["--input", "--store", "--follow-merges"]),
        "traces": (find_traces, ["--input", "--store", "--output"]),
        "leaders": (leaders, ["--store", "--output"]),
        "merge": (merge, ["--store"]),
        "index": (index, ["--store"]),
        "compact": (compact, ["--store"]),
        "usage": (usage, ["--store", "--output"]),
        "reset": (reset, ["--store"]),
        "obsolete": (list_obsolete, ["--store"]),
        "report": (write_report, ["--store", "--to"]),
        "sql": (sql, ["statement", "--store", "--output"]),
        "query": (query, ["name", "--input", "--output"]),
    }
    parser = argparse.ArgumentParser(
        prog="papertrends", description="Papers and keyword trends."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
