"""Turn inconsistent client and invoice files into clean tables and billing reports, on Spark."""

import sys

from pyspark import cloudpickle

from ledgerflow.jobs.billing import run_billing
from ledgerflow.plans.ledger import Ledger
from ledgerflow.policy import Period, Policy, Pricing
from ledgerflow.session import build_session

__all__ = ["Ledger", "Period", "Policy", "Pricing", "build_session", "run_billing"]

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
