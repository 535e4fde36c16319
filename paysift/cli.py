"""Command-line interface: ``python -m paysift <job or query> <data folder> [options]``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysift.catalog import entry_points
from paysift.functions.clock import PERIODS
from paysift.operators.findings import SEVERITIES
from paysift.plans.networks import CASE_PARTS
from paysift.session import build_session
from paysift.sources.folders import Folder

# argparse settings for each entry point parameter after (spark, data_dir).
_OPTIONS = {
    "output_dir": {"help": "folder for the job's tables", "required": True},
    "inbox_dir": {
        "help": "folder in which deliveries arrive (default: follow the data folder's payments)"
    },
    "model_dir": {"help": "folder of the stored model"},
    "features_dir": {"help": "folder of the stored timing features"},
    "cutoff": {
        "help": "first day of the delivery, as YYYY-MM-DD",
        "type": dt.date.fromisoformat,
    },
    "period": {"help": "length of a period", "choices": PERIODS},
    "rank": {"help": "size rank of the ring, from 1", "type": int},
    "member": {"help": "id of any member of the ring, in place of its rank"},
    "part": {"help": "what to show of the ring", "choices": CASE_PARTS},
    "as_parquet": {"help": "write Parquet instead of CSV", "action": "store_true"},
    "as_csv": {"help": "write CSV instead of Parquet", "action": "store_true"},
    "in_place": {
        "help": "follow the payments' files without a copy; none may change",
        "action": "store_true",
    },
    "seed": {"help": "number that fixes the positions", "type": int},
    "statement": {"help": "the SQL statement to run"},
    "month": {"help": "month to report, as YYYY-MM"},
    "redo": {"help": "months to report again, as YYYY-MM", "nargs": "+"},
    "days": {
        "help": "days to look at, as YYYY-MM-DD",
        "nargs": "+",
        "type": dt.date.fromisoformat,
    },
    "start": {
        "help": "first day to score, as YYYY-MM-DD",
        "type": dt.date.fromisoformat,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paysift", description="Payment fraud analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for name, function in entry_points().items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        command.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            option = {
                "required": parameter.default is parameter.empty,
                **_OPTIONS[parameter.name],
            }
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **option,
            )
        command.add_argument(
            "--save",
            help="new folder for the whole result: CSV if it ends in .csv, else Parquet",
        )
        command.add_argument(
            "--largest",
            nargs="+",
            metavar="COLUMN",
            help="sort by these columns, largest first",
        )
        command.add_argument(
            "--master",
            help="Spark master (default: that of spark-submit, else this machine)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query, then save its result or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    function, save_path, sort_columns, master = map(
        options.pop, ("function", "save", "largest", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paysift").setLevel(logging.INFO)

    spark = build_session(master)
    result = function(spark, **options)
    if sort_columns:
        result = result.orderBy(sort_columns, ascending=False)
    elif save_path is None and "statement" not in options:
        result = _sort_by_severity(result, function.__name__)
    if save_path is None:
        result.show(truncate=40)
    else:
        Folder(spark, save_path).write(result, mode="error")


def _sort_by_severity(result: DataFrame, name: str) -> DataFrame:
    """Sort a preview by severity, falling back to its rank columns, if any.

    Only the first rows are fetched, so Spark takes the top N per task instead of running a full sort.
    """
    if name in SEVERITIES:
        return result.orderBy(SEVERITIES[name].key().desc())
    rank_columns = [column for column in result.columns if column.endswith("_rank")]
    return result.orderBy(rank_columns) if rank_columns else result
