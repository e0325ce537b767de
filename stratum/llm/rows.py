"""Pick rows of a wide table by a table of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys broadcast at most (8 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def pick(rows: DataFrame, keys: DataFrame, column: str | list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is (``left_anti``: is not) in ``keys``, or joined with them as ``how`` says; wide rows stay in place while the keys are few.

    ``keys`` should be checkpointed or cheap, as it is counted first.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, column, how)
