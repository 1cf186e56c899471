"""Ingestion steps from a landing to cleaned rows, shared by the billing job and the landing stream."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ledgerflow.ingest.free_dates import FREE_FORM_FORMATS
from ledgerflow.ingest.inference import infer_layouts
from ledgerflow.ingest.intake import report_intake, scan_landing
from ledgerflow.ingest.rules import rule_shape
from ledgerflow.ingest.standardize import get_rejected_lines, source_order, standardize
from ledgerflow.operators.joins import Lookup
from ledgerflow.plans.ledger import Ledger, merge_clients, merge_invoices
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schema import CLIENTS, INVOICES
from ledgerflow.session import run_concurrently
from ledgerflow.sources.landing import Landing


@dataclass(frozen=True)
class LoadedFeeds:
    """A landing of complete records, together with the inferred layout of each file."""

    landing: Landing
    layouts: Lookup
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def load(
        cls,
        landing: Landing,
        report_path: str | None = None,
        policy: Policy = DEFAULT_POLICY,
    ) -> LoadedFeeds:
        """Infer the file layouts and, if `report_path` is set, report skipped files and lines there."""
        extra_formats = (
            *policy.extra_date_forms,
            *(FREE_FORM_FORMATS if policy.own_date_conventions else ()),
        )
        scan = scan_landing(landing, partial(rule_shape, more_dates=extra_formats))
        report_tasks = (
            [partial(report_intake, scan, report_path)] if report_path else []
        )
        layouts, *_ = run_concurrently(
            landing.files.sparkSession, partial(infer_layouts, scan), *report_tasks
        )
        return cls(landing, layouts, policy)

    def rows(self, feed: str) -> DataFrame:
        return standardize(self.landing, self.layouts, feed, self.policy)

    def rejected(self) -> DataFrame:
        return get_rejected_lines(self.landing, self.layouts)

    def clients(self) -> DataFrame:
        return merge_clients(self.rows(CLIENTS), source_order())

    def invoices(self) -> DataFrame:
        return merge_invoices(self.rows(INVOICES), source_order())

    def ledger(self) -> Ledger:
        return Ledger(self.invoices(), self.clients())
