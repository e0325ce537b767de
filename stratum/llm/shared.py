"""Bounded objects that every worker needs."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from stratum._shipping import ship_with_tasks

ship_with_tasks(__name__)


class Shared:
    """An object broadcast once and unpacked once per worker, together with its class.

    What the object remembers while working (known words, say) is kept from
    task to task.  Only for objects whose size has a bound.
    """

    def __init__(self, spark: SparkSession, value: object):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self):
        if not hasattr(self.packed, "unpacked"):
            self.packed.unpacked = cloudpickle.loads(self.packed.value)
        return self.packed.unpacked
