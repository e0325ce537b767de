"""Contiguous k-fold assignment in key order, without sorting or storing rows.

Which fold a row belongs to depends on ``k`` boundary keys only.  They are
found by repeated counting: the keys are counted by their leading bits, which
tells in which narrow range each boundary lies; only the keys in those ranges
are counted by their next bits, and so on.  Each pass reads the key column and
sends at most a few thousand counts per boundary to the Spark driver, whatever
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits of the keys that one pass tells apart.
_BITS = 12


def _ordinal(df: DataFrame, key: str) -> Column:
    """The key as a 64-bit integer of the same order."""
    kind = df.schema[key].dataType
    if isinstance(kind, T.IntegralType):
        return F.col(key).cast("bigint")
    if isinstance(kind, T.DateType):
        return F.unix_date(key).cast("bigint")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(key).cast("timestamp"))
    raise TypeError(f"{key!r} must be an integer, a date or a timestamp to cut rows in its order, not {kind.simpleString()}")


def keys_at(keys: DataFrame, positions: list[int], low: int, high: int) -> dict[int, tuple[int, int]]:
    """The values at 0-based ``positions`` of a single sorted integer column, and how many values are smaller.

    All values lie between ``low`` and ``high``.  Nothing is sorted.
    """
    value = F.col(keys.columns[0])
    shift = 0
    while (high >> shift) - (low >> shift) >= 1 << _BITS:
        shift += 1
    ranges: dict[int, int | None] = dict.fromkeys(positions)  # leading bits of the value wanted, once known
    smaller = dict.fromkeys(positions, 0)
    inside, step = keys, None
    while positions:
        counts: dict[int | None, list[tuple[int, int]]] = {}
        for part, n in sorted(map(tuple, inside.groupBy(F.shiftright(value, shift)).count().collect())):
            counts.setdefault(None if step is None else part >> step, []).append((part, n))
        for position in positions:
            for part, n in counts[ranges[position]]:
                if position < smaller[position] + n:
                    ranges[position] = part
                    break
                smaller[position] += n
        if shift == 0:
            break
        inside = keys.where(F.shiftright(value, shift).isin(sorted(set(ranges.values()))))
        step = min(shift, _BITS)
        shift -= step
    return {position: (ranges[position], smaller[position]) for position in positions}


def fold_size(n: int, k: int) -> int:
    if not 2 <= k <= n:
        raise ValueError(f"need 2 <= k <= n, got k={k}, n={n}")
    return n // k


def assign_folds(df: DataFrame, order_by: str, k: int, fold: str = "fold") -> tuple[DataFrame, int, int]:
    """Cut rows, in ``order_by`` order, into ``k`` contiguous folds of ``floor(n / k)``.

    Returns ``(rows with fold, n, fold size)``; the last ``n mod k`` rows are
    in no fold and are dropped.  Nothing is shuffled at random.  Rows with
    equal keys share a fold; if a boundary falls between them, or a key is
    null, the cut is not defined and a ``ValueError`` is raised.
    """
    key = _ordinal(df, order_by)
    n, known, low, high = df.agg(F.count(F.lit(1)), F.count(key), F.min(key), F.max(key)).first()
    if known < n:
        raise ValueError(f"{order_by!r} must not be null to cut rows in its order")
    size = fold_size(n, k)
    starts = keys_at(df.select(key.alias("_key")), [p for p in range(size, size * k + 1, size) if p < n], low, high)
    if any(smaller != position for position, (_, smaller) in starts.items()):
        raise ValueError(f"rows with equal {order_by!r} lie on both sides of a fold boundary")
    number = F.lit(0)
    for start, _ in starts.values():
        number = number + (key >= F.lit(start)).cast("int")
    return df.withColumn(fold, number).where(F.col(fold) < k), n, size


def fold_split(folded: DataFrame, f: int, fold: str = "fold") -> tuple[DataFrame, DataFrame]:
    """``(train, valid)`` for fold ``f``: the union of the other folds, and fold ``f``."""
    return folded.where(F.col(fold) != f), folded.where(F.col(fold) == f)


def fold_roles(folded: DataFrame, key: str, k: int, fold: str = "fold") -> DataFrame:
    """``(fold, key, role)`` for every fold ``f``: 'valid' in fold f, 'train' elsewhere.

    Each row appears once per fold (``k`` copies), which is the size of the
    answer itself.
    """
    folds = F.array(*[F.lit(f) for f in range(k)])
    return folded.select(
        F.explode(folds).alias("_f"), F.col(key), F.col(fold).alias("_own")
    ).select(
        F.col("_f").cast("int").alias("fold"), key,
        F.when(F.col("_own") == F.col("_f"), F.lit("valid")).otherwise(F.lit("train")).alias("role"),
    )
