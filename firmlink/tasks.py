"""Make library code used inside Spark tasks available on executors.

Functions passed to ``mapInPandas`` or pandas UDFs are pickled. Registering
the package for pickling by value sends its code with each task, so
executors need no separate installation of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(package_name: str) -> None:
    """Pickle the named package's functions and classes by value."""
    cloudpickle.register_pickle_by_value(sys.modules[package_name])
