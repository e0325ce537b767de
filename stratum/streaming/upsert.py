"""Incremental merge of batch partials into a stored keyed summary table.

The store is a versioned table of ``(*keys, mean, var, count)``.  Applying a
batch computes its partials, merges them into the current version with the
centred pairwise formula (a full outer join on the keys: existing keys are
merged, new keys inserted, empty partials change nothing) and commits the
result as the next version tagged with the batch id.  A batch whose tag is
already committed -- a re-run after a restart -- is skipped, so every batch
is applied once.  The result does not depend on how rows are cut into
batches or in which order the batches come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import moments as M
from stratum.sources.tables import committed_tags, current_version, read_version, write_version


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str, keys: list[str],
                value: str) -> bool:
    """Fold one batch into the store; False if that batch was applied before."""
    tag = f"batch{batch_id}"
    if tag in committed_tags(spark, store):
        return False
    partials = M.moments(batch, value, keys)
    if current_version(spark, store) is None:
        merged = partials
    else:
        merged = M.combine(read_version(spark, store), partials, keys)
    write_version(merged.select(*keys, "mean", "var", "count"), store, tag=tag)
    return True


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return read_version(spark, store)
