"""Windowed clickstream analytics for page views and user activity on Spark."""

import sys

from pyspark import cloudpickle

from viewtide.operators.windows import Windows
from viewtide.session import build_session
from viewtide.sources.tables import Table
from viewtide.streaming.runs import StreamRun

__all__ = ["StreamRun", "Table", "Windows", "build_session"]

# Pickle the Arrow helpers by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
