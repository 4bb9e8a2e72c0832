"""Job entry points that run on one data directory, as functions of ``(spark, data_dir)``.

Each binds the inputs from a :class:`~dimweave.sources.feeds.DataFolder` and the settings in
:mod:`dimweave.queries.settings`, runs the job to completion in scratch space, and returns the result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimweave.queries import audits, changes, dimensions, rules, store
