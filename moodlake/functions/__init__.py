"""Pure-Python helpers that run inside Spark tasks (stemmer, rewrites)."""

from __future__ import annotations

import sys


def ship_by_value() -> None:
    """Pickle this package's code by value into Python UDFs.

    Executors then need no installed copy of the package: the functions a
    UDF calls travel with the task.
    """
    from pyspark import cloudpickle

    package = sys.modules["moodlake"]
    cloudpickle.register_pickle_by_value(package)


def vectorized(fn, return_type):
    """An Arrow-batched pandas UDF over ``fn`` (Series -> Series), shipped by value."""
    from pyspark.sql.functions import pandas_udf

    ship_by_value()
    return pandas_udf(fn, return_type)
