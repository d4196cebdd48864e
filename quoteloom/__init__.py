"""Build ticks, bars and market analytics from captured quote pages with Apache Spark."""

import sys

from pyspark import cloudpickle

from quoteloom.rules import IngestRules, Markers, MarketClock, PageLayout

__all__ = ["IngestRules", "Markers", "MarketClock", "PageLayout"]

# Serialize the few NumPy kernels with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
