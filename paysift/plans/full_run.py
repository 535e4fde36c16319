"""End-to-end pipeline from raw tables to reports and fraud rings. Completed stages are skipped on restart."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysift.columns import PAIR_KEYS
from paysift.dataset import load_cleaned, load_payment_parts, store_cleaned
from paysift.functions.clock import parse_month
from paysift.operators import promotions, reports, rules
from paysift.operators.frames import union_with_label
from paysift.operators.profiling import count_rows
from paysift.plans.analysis import write_feature_tables
from paysift.plans.networks import write_fraud_rings
from paysift.plans.reporting import DEFAULT_MONTH
from paysift.session import run_concurrently
from paysift.sources.feature_tables import read_features
from paysift.sources.folders import Folder
from paysift.sources.schemas import COMPANIES, PAYMENT_TABLES, SCHEMAS, TRANSACTIONS
from paysift.sources.tables import check_schemas, locate_table
from paysift.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

OUTPUTS = {
    "clean": PAYMENT_TABLES,
    "features": (
        "relationship_score",
        "transaction_frequency_metrics",
        "promotion_exploitation",
        "transaction_scaled",
    ),
    "reports": ("suspicious_pairs", "monthly_fraud_report", "promo_misuse_report"),
    "rings": ("fraud_edge_list", "fraud_ring_analysis"),
}


class UnfinishedStageError(RuntimeError):
    """Raised when an output is read before its stage has finished."""


class FullRun:
    """A resumable run of all pipeline stages, written to one output folder.

    Each stage clears its completion marker before writing and records its input fingerprints there afterwards.
    A stage counts as finished only while its marker matches, so changing the input files or the month reruns
    the affected stages, and partial output is never read.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output: Folder, month: str):
        parse_month(month)
        check_schemas(spark, data_dir)
        self.spark = spark
        self.data_dir = data_dir
        self.output = output
        self.month = month
        sources = (locate_table(spark, data_dir, name) for name in PAYMENT_TABLES)
        self._inputs = {source.uri(): source.fingerprint() for source in sources}

    def run(self) -> None:
        """Run the unfinished stages. ``rings`` depends only on ``clean``, so it runs concurrently with the rest."""

        def run_features_and_reports() -> None:
            self._run_stage("features", self._write_features)
            self._run_stage("reports", self._write_reports)

        self._run_stage("clean", self._write_cleaned)
        run_rings = partial(self._run_stage, "rings", self._write_rings)
        run_concurrently(
            self.spark, {"reports": run_features_and_reports, "rings": run_rings}
        )

    def is_finished(self, stage: str) -> bool:
        return self._record(stage).read_text() == self._expected_record(stage)

    def read(self, stage: str, name: str, month: str | None = None) -> DataFrame:
        """Read an output of a finished stage. Payment-level feature tables can be filtered to a single ``month``."""
        if not self.is_finished(stage):
            raise UnfinishedStageError(
                f"Stage {stage} has not finished, so {name} may be incomplete."
            )
        if stage == "clean":
            return load_cleaned(self.spark, (self.output / stage).path, name)
        if stage == "features":
            return read_features(self.output / stage, name, month)
        if name == "fraud_edge_list":
            edge_schema = StructType([SCHEMAS[TRANSACTIONS][key] for key in PAIR_KEYS])
            return (self.output / stage / f"{name}.csv").read(edge_schema)
        return (self.output / stage / f"{name}.parquet").read()

    def _run_stage(self, stage: str, write_outputs: Callable[[Folder], None]) -> None:
        if self.is_finished(stage):
            log.info("Stage %s is already finished", stage)
            return
        log.info("Running stage %s", stage)
        self._record(stage).write_text()
        write_outputs(self.output / stage)
        self._record(stage).write_text(self._expected_record(stage))

    def _record(self, stage: str) -> Folder:
        return self.output / "finished" / f"{stage}.json"

    def _expected_record(self, stage: str) -> str:
        return json.dumps(
            {
                "inputs": self._inputs,
                "month": self.month if stage == "reports" else None,
            }
        )

    def _write_cleaned(self, folder: Folder) -> None:
        def write_table(name: str) -> None:
            store_cleaned(
                load_cleaned(self.spark, self.data_dir, name),
                folder / f"{name}.parquet",
            )

        run_concurrently(
            self.spark, {name: partial(write_table, name) for name in PAYMENT_TABLES}
        )

    def _write_features(self, folder: Folder) -> None:
        write_feature_tables(
            load_payment_parts(self.spark, (self.output / "clean").path), folder
        )

    def _write_reports(self, folder: Folder) -> None:
        payments = self.read("clean", TRANSACTIONS)
        companies = self.read("clean", COMPANIES)
        read_metrics = partial(self.read, "features", "transaction_frequency_metrics")
        builders = {
            "suspicious_pairs": partial(rules.suspicious_pairs, read_metrics()),
            "monthly_fraud_report": lambda: reports.monthly_fraud_reports(
                read_metrics(self.month), companies, [self.month]
            ),
            "promo_misuse_report": partial(promotions.promo_misuse_report, payments),
        }
        folder.write_tables(builders)

    def _write_rings(self, folder: Folder) -> None:
        write_fraud_rings(
            self.read("clean", TRANSACTIONS), self.read("clean", COMPANIES), folder
        )


def raw_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Run or resume the cleaning, feature, report and fraud ring stages, and return each output's row count."""
    pipeline = FullRun(
        spark, data_dir, resolve_output_folder(spark, output_dir, "run"), month
    )
    pipeline.run()
    row_counts = {
        stage: count_rows(
            {name: pipeline.read(stage, name) for name in output_names}, "output_name"
        )
        for stage, output_names in OUTPUTS.items()
    }
    return union_with_label(row_counts, "stage_name")
