"""Ship Python code that runs inside Spark tasks along with the task.

Functions given to ``mapInArrow``, ``applyInPandas`` and similar are
pickled. Modules registered here are pickled by value, so executors need
no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
