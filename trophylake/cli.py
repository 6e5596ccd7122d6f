"""Command-line interface with one subcommand per scheduled job."""

import argparse
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from trophylake import jobs
from trophylake.incremental.batches import ingest_batch
from trophylake.maintenance.compaction import compact_history, file_report
from trophylake.maintenance.erasure import erase_players
from trophylake.maintenance.retraction import retract_delivery
from trophylake.plans.bronze import append_drop, run_bronze
from trophylake.plans.gold import create_views, published_star, run_gold, stage_star
from trophylake.plans.latest_only import LATEST_ONLY_RULES
from trophylake.plans.refresh import refresh_report, run_drop, run_refresh
from trophylake.plans.silver import CleaningRule, run_silver
from trophylake.plans.star_diff import compare_stars
from trophylake.quality.csv_files import load_files
from trophylake.quality.star import audit_star
from trophylake.runtime import build_session, checkpoint
from trophylake.sources.csv_exports import RawZone
from trophylake.sources.exports import CONSOLES, EXPORTS, HISTORY, Export
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.history_feed import HistorySink
from trophylake.streaming.runner import (
    read_csv_stream,
    start_stream,
    read_landing_stream,
)

log = logging.getLogger("trophylake")

_EXPORTS_BY_TABLE = {export.table: export for export in EXPORTS}
_MAX_DISPLAY_ROWS = 30


def _build_raw_zone(args: argparse.Namespace) -> RawZone:
    return RawZone(
        args.raw, args.consoles, {"multiLine": "false"} if args.single_line else {}
    )


def _get_rules(args: argparse.Namespace) -> Mapping[Export, CleaningRule]:
    return LATEST_ONLY_RULES if args.latest_only else {}


def _get_source_dir(args: argparse.Namespace) -> str:
    return args.landing or args.warehouse


def _bronze(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Overwrite the six bronze tables from the consoles' CSV files."""
    return run_bronze(warehouse, _build_raw_zone(args))


def _silver(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Overwrite the six silver tables from the stored bronze tables."""
    return run_silver(warehouse, _get_rules(args))


def _gold(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Publish the fourteen star schema views from the stored silver tables."""
    return run_gold(warehouse)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run bronze, silver and gold in order; pass the id of an interrupted refresh to resume it."""
    log.info("Refresh %s; pass this as --id to resume after a failure", args.id)
    run_refresh(warehouse, _build_raw_zone(args), args.id, _get_rules(args))
    return refresh_report(warehouse, args.id)


def _drop(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a numbered CSV file drop into bronze, silver and the star schema, unless already loaded."""
    run_drop(warehouse, _build_raw_zone(args), args.drop, _get_rules(args))


def _release(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Stage a new star schema, save its diff against the published one as changes.<view>, and publish it."""
    create_views(warehouse)
    staged = stage_star(warehouse)
    diff_df = checkpoint(compare_stars(warehouse, staged))
    if not args.dry_run:
        staged.release()
    return diff_df


def _erase(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Permanently delete the players in a landing zone's erasure requests from every table."""
    erasure = erase_players(
        warehouse, Records(warehouse.spark, args.landing).erasure_requests()
    )
    for folder in erasure.old_folders:
        log.warning(
            "Remove %s to complete the erasure; an earlier run wrote it", folder
        )
    return erasure.proof


def _retract(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    """Roll back one day's delivery from bronze and the incremental tables."""
    return retract_delivery(warehouse, args.day)


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Compact the silver history into a few files per console and month."""
    compact_history(warehouse)
    return file_report(warehouse).orderBy("console", "month")


def _audit(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Validate the keys, referential integrity and prices of the published star schema."""
    create_views(warehouse)
    return audit_star(published_star(warehouse.spark)).orderBy(
        "view_name", "check_name"
    )


def _append(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append a numbered CSV file drop to a bronze table, unless already loaded."""
    was_appended = append_drop(
        warehouse, _build_raw_zone(args), _EXPORTS_BY_TABLE[args.table], args.drop
    )
    log.info(
        "Drop %s %s",
        args.drop,
        "was appended" if was_appended else "had been loaded before",
    )


def _files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load an export's manually created landing files into bronze.<table>_files, using each file's own header."""
    return load_files(
        warehouse,
        Records(warehouse.spark, args.landing).files(),
        _EXPORTS_BY_TABLE[args.table],
    )


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Merge a range of deliveries into an incremental table."""
    reader = Records(warehouse.spark, _get_source_dir(args))
    table_spec = jobs.INCREMENTAL_TABLES[args.table]
    table = table_spec.open(warehouse, _get_source_dir(args))
    ingest_batch(
        table,
        "merge",
        args.batch,
        *(
            reader.read(export, args.since, args.before)
            for export in table_spec.exports
        ),
    )
    return table.rows()


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream the Parquet files that arrive in a folder into an incremental table."""
    table_spec = jobs.INCREMENTAL_TABLES[args.table]
    stream = read_landing_stream(
        warehouse.spark, args.inbox, table_spec.exports[0], args.max_files
    )
    table = table_spec.open(warehouse, _get_source_dir(args))
    start_stream(
        stream, table, f"{warehouse.root}/_streams/{args.table}", args.every
    ).awaitTermination()


def _feed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream history CSV files into bronze and silver as they arrive in the consoles' folders."""
    stream = read_csv_stream(
        warehouse.spark, args.inbox, HISTORY, args.consoles, args.max_files
    )
    start_stream(
        stream,
        HistorySink(warehouse),
        f"{warehouse.root}/_streams/history_feed",
        args.every,
    ).awaitTermination()


def _report(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Compute an audit, a report or a model and store it as reports.<name>."""
    warehouse.replace(
        f"reports.{args.name}",
        jobs.REPORTS[args.name](warehouse.spark, _get_source_dir(args)),
    )
    return warehouse.table(f"reports.{args.name}")


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Quarantine rows rejected by cleaning and malformed records from manually created files."""
    return jobs.run_quarantine(
        warehouse, Records(warehouse.spark, _get_source_dir(args))
    )


def _retired(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Print the folders of table versions that are no longer read. Nothing is deleted."""
    for name in warehouse.table_names():
        for folder in warehouse.retired_folders(name):
            print(folder)


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    names = ("all", "consoles", "raw", "rules", "landing", "inbox")
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}
    groups["all"].add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    groups["all"].add_argument(
        "--format", default="parquet", help="file format of new tables"
    )
    groups["consoles"].add_argument(
        "--consoles", nargs="+", default=CONSOLES, help="console folders to read"
    )
    groups["raw"].add_argument(
        "--raw", required=True, help="folder that holds <console>/<export>.csv"
    )
    groups["raw"].add_argument(
        "--single-line", action="store_true", help="no field spans lines; read faster"
    )
    groups["rules"].add_argument(
        "--latest-only", action="store_true", help="keep only the latest row of each id"
    )
    groups["landing"].add_argument(
        "--landing", help="read these raw_*.parquet tables instead of the warehouse"
    )
    groups["inbox"].add_argument(
        "--inbox", required=True, help="folder in which new files arrive"
    )
    groups["inbox"].add_argument(
        "--every",
        help="keep running, with a batch every such interval, as in '5 minutes'",
    )
    groups["inbox"].add_argument("--max-files", type=int, help="most files to a batch")
    return groups


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trophylake", description="A warehouse for the exports of game networks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    option_groups = _build_option_groups()

    def add_command(
        name: str, handler: Callable[..., DataFrame | None], *groups: str
    ) -> argparse.ArgumentParser:
        parents = [option_groups[group] for group in ("all", *groups)]
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("bronze", _bronze, "raw", "consoles")
    add_command("silver", _silver, "rules")
    add_command("gold", _gold)
    refresh_parser = add_command("refresh", _refresh, "raw", "consoles", "rules")
    refresh_parser.add_argument(
        "--id", default=uuid.uuid4().hex[:12], help="name of this refresh"
    )
    add_command("drop", _drop, "raw", "consoles", "rules").add_argument(
        "--drop", type=int, required=True, help="its number"
    )
    add_command("release", _release).add_argument(
        "--dry-run", action="store_true", help="compare, but release nothing"
    )
    add_command("audit", _audit)

    append_parser = add_command("append", _append, "raw", "consoles")
    append_parser.add_argument("table", choices=_EXPORTS_BY_TABLE)
    append_parser.add_argument(
        "--drop", type=int, required=True, help="number of the drop"
    )
    files_parser = add_command("files", _files)
    files_parser.add_argument("table", choices=_EXPORTS_BY_TABLE)
    files_parser.add_argument(
        "--landing", required=True, help="folder that holds raw_files.parquet"
    )
    merge_parser = add_command("merge", _merge, "landing")
    merge_parser.add_argument("table", choices=jobs.INCREMENTAL_TABLES)
    merge_parser.add_argument(
        "--batch", type=int, required=True, help="number of the batch; numbers ascend"
    )
    merge_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of delivery to merge"
    )
    merge_parser.add_argument(
        "--before", type=date.fromisoformat, help="first day of delivery to leave out"
    )
    streamable_tables = [
        name
        for name, table_spec in jobs.INCREMENTAL_TABLES.items()
        if len(table_spec.exports) == 1
    ]
    add_command("stream", _stream, "inbox", "landing").add_argument(
        "table", choices=streamable_tables
    )
    add_command("feed", _feed, "inbox", "consoles")

    report_parser = add_command("report", _report, "landing")
    report_parser.add_argument(
        "name", choices=jobs.REPORTS, metavar="name", help=", ".join(jobs.REPORTS)
    )
    add_command("quarantine", _quarantine, "landing")
    add_command("erase", _erase).add_argument(
        "--landing", required=True, help="folder that holds erasure_requests.parquet"
    )
    add_command("retract", _retract).add_argument(
        "day", type=date.fromisoformat, help="day of the faulty delivery"
    )
    add_command("compact", _compact)
    add_command("retired", _retired)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    result = args.run(Warehouse(build_session(), args.warehouse, args.format), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
