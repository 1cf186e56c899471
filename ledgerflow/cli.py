"""Clean tables and billing reports from inconsistent client and invoice files."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from inspect import signature
from pathlib import Path

from ledgerflow.jobs.billing import compute_control_totals, run_billing
from ledgerflow.jobs.quarantine import quarantine_lines
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.queries.catalog import QUERIES
from ledgerflow.session import build_session
from ledgerflow.sources.landing import read_folder
from ledgerflow.storage.parquet_tables import replace_table
from ledgerflow.streaming.alerts import SavingsAlerts
from ledgerflow.streaming.landing import LandingInvoices
from ledgerflow.streaming.model import BillingModel
from ledgerflow.streaming.records import BillingSpells, DistinctRecords, FeedHealth
from ledgerflow.streaming.revenue import MonthlyRevenue

STREAMS = {
    "landing-invoices": LandingInvoices,
    "distinct-records": DistinctRecords,
    "billing-model": BillingModel,
    "monthly-revenue": MonthlyRevenue,
    "savings-alerts": SavingsAlerts,
    "feed-health": FeedHealth,
    "billing-spells": BillingSpells,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    options.command(options)


def _run(options: Namespace) -> None:
    """turn a landing folder into three tables and six reports"""
    spark = build_session()
    run_billing(spark, options.input_dir, options.output_dir, options.policy)
    compute_control_totals(
        spark, options.output_dir, options.policy.rerouted.scale
    ).show(truncate=False)


def _quarantine(options: Namespace) -> None:
    """collect the lines of a landing folder that cleaning rejects"""
    landing = read_folder(build_session(), options.input_dir)
    rejected_df = quarantine_lines(landing, options.output_dir, options.policy)
    rejected_df.groupBy("feed", "reason").count().orderBy("feed", "reason").show()


def _archive(options: Namespace) -> None:
    """store a landing folder's feeds as the two tables that the landing queries read"""
    landing = read_folder(build_session(), options.input_dir)
    landing.files.write.parquet(f"{options.data_dir}/landing_files.parquet")
    landing.lines.drop("feed").write.parquet(
        f"{options.data_dir}/landing_lines.parquet"
    )


def _list(options: Namespace) -> None:
    """list the ready-made queries"""
    print(
        "\n".join(
            f"{name:30}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        )
    )


def _query(options: Namespace) -> None:
    """run a ready-made query over a data folder and store its result"""
    query = QUERIES[options.name]
    query_kwargs = (
        {"output_dir": options.output_dir}
        if "output_dir" in signature(query).parameters
        else {}
    )
    result_df = query(build_session(), options.data_dir, **query_kwargs)
    replace_table(result_df, f"{options.output_dir}/Results/{options.name}").show()


def _stream(options: Namespace) -> None:
    """bring a streaming job's tables up to date with its inbox"""
    job = STREAMS[options.job](
        build_session(), options.inbox, options.folder, policy=options.policy
    )
    if options.every:
        job.keep_up(options.every)
    else:
        job.catch_up()
        job.result().show()


def _close_day(options: Namespace) -> None:
    """bring the savings alerts up to date, and settle their last day too"""
    job = SavingsAlerts(
        build_session(), options.inbox, options.folder, policy=options.policy
    )
    job.close_day()
    job.result().show()


def _policy_file(path: str) -> Policy:
    return Policy.from_json(Path(path).read_text())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    positionals = {
        _run: ("input_dir", "output_dir"),
        _quarantine: ("input_dir", "output_dir"),
        _archive: ("input_dir", "data_dir"),
        _list: (),
        _query: ("name", "data_dir", "output_dir"),
        _stream: ("job", "inbox", "folder"),
        _close_day: ("inbox", "folder"),
    }
    choices = {"name": QUERIES, "job": STREAMS}
    for command, arg_names in positionals.items():
        subparser = subparsers.add_parser(
            command.__name__[1:].replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, choices=choices.get(name), metavar=name)
        if command in (_run, _quarantine, _stream, _close_day):
            subparser.add_argument(
                "--policy",
                type=_policy_file,
                default=DEFAULT_POLICY,
                help="a JSON file of settings",
            )
    subparsers.choices["stream"].add_argument(
        "--every", type=float, help="keep running; the pause in seconds"
    )
    return parser
