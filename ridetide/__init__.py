"""Surge pricing and market analytics for ride events, on PySpark."""

import sys

from pyspark import cloudpickle

from ridetide.rules import STANDARD_RULE, PricingRule

__all__ = ["STANDARD_RULE", "PricingRule"]

# Pickle the few numpy helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
