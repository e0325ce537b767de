"""Make library code that runs inside Python workers importable there.

Functions handed to ``mapInPandas`` and friends are pickled by reference to
their module by default, which requires the package to be installed on
every executor.  Modules that define such functions register themselves
here so that their code travels with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
