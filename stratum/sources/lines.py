"""CSV exports delivered as physical lines: ``(line_id, chunk_id, line)``.

Each ``chunk_id`` is one file, ``line_id`` orders its lines, and the first
line of a chunk is its header.  Two readers:

* :func:`ragged_values` reads one integer field by its offset from the
  *right* of a comma split that ignores quotes, so commas and line breaks in
  earlier text fields do no harm.  Pure column expressions; no ordering.
* :func:`csv_records` reassembles RFC 4180 records (quoted fields may hold
  commas, doubled quotes and line breaks) and parses them with an explicit
  schema.  Whether a line starts a record depends on the parity of the
  quotes before it in its file -- a prefix sum along the file.  It is
  computed in two levels so that one huge file is not a single task: lines
  are cut into blocks of ``block_lines`` consecutive line ids, each block's
  parity is a grouped sum, the running parity over blocks is a window over
  that small table, and the running parity inside a block is a window
  partitioned by block.  The record start is found the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import materialize

INTEGER_PATTERN = "^[+-]?[0-9]+$"


def strip_cr(line: Column) -> Column:
    """The line without a carriage return at its end."""
    return F.regexp_replace(line, "\r$", "")


def chunk_headers(lines: DataFrame) -> DataFrame:
    """``(chunk_id, header)``: the text of the first line of each chunk."""
    return lines.groupBy("chunk_id").agg(
        strip_cr(F.min_by("line", "line_id")).alias("header")
    )


def field_offset_from_right(header: Column, field: str) -> Column:
    """1-based position of ``field`` counted from the right of the comma-split header."""
    parts = F.split(header, ",", -1)
    return (F.size(parts) - F.array_position(parts, F.lit(field)) + 1).cast("int")


def field_from_right(text: Column, k: Column, field: str) -> Column:
    """The integer in the ``k``-th field from the right of a comma split that ignores quotes.

    Null if there are ``k`` fields or fewer, or the field is empty; a field
    that is not a base-10 integer fails the job.
    """
    parts = F.split(text, ",", -1)
    raw = F.when((k > 0) & (F.size(parts) > k), F.element_at(parts, -k))
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("bigint")).when(
        raw.rlike(INTEGER_PATTERN), raw.cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{field} is not an integer: "), raw)).cast("bigint"))


def ragged_values(lines: DataFrame, field: str = "price") -> DataFrame:
    """``(line_id, chunk_id, value)`` for every line; ``value`` is set where the line contributes.

    A data line contributes if its comma split has more than ``k`` fields and
    the ``k``-th from the right is not empty, ``k`` being the field's offset
    from the right in the chunk header.  A contributed field that is not a
    base-10 integer fails the job.  Header lines (lines equal to their
    chunk's header) are never data.  The header table has one row per chunk
    and is joined by key; adaptive execution broadcasts it when it is small.
    """
    headers = chunk_headers(lines).withColumn("_k", field_offset_from_right(F.col("header"), field))
    text = strip_cr(F.col("line"))
    joined = lines.join(headers, "chunk_id", "inner")
    value = field_from_right(F.when(text != F.col("header"), text), F.col("_k"), field)
    return joined.select("line_id", "chunk_id", value.alias("value"))


# ---------------------------------------------------------------- RFC 4180 records

def _quote_parity(line: Column) -> Column:
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2).cast("int")


def record_starts(lines: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Lines with ``record_id``: the ``line_id`` of the first line of their record.

    A line starts a record when the quotes before it in its file are
    balanced.  Inside a block the running quote parity ``p`` and, for both
    possible states on entering the block, the latest line that would start
    a record are one window pass.  A window over the (small) block table then
    fixes each block's entering state and the last record start before it,
    and a join hands those back to the lines.
    """
    text = strip_cr(F.col("line"))
    df = lines.select("line_id", "chunk_id", text.alias("text")).withColumn(
        "_q", _quote_parity(F.col("text"))
    ).withColumn("_block", F.floor(F.col("line_id") / F.lit(block_lines)))
    in_block = Window.partitionBy("chunk_id", "_block").orderBy("line_id")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    p = F.coalesce(F.sum("_q").over(before), F.lit(0)) % 2
    df = df.withColumn("_p", p.cast("int"))
    # Latest start so far if the block is entered outside (0) or inside (1) quotes.
    df = df.withColumn("_s0", F.max(F.when(F.col("_p") == 0, F.col("line_id"))).over(upto)) \
           .withColumn("_s1", F.max(F.when(F.col("_p") == 1, F.col("line_id"))).over(upto))
    blocks = df.groupBy("chunk_id", "_block").agg(
        (F.sum("_q") % 2).alias("_parity"),
        F.max(F.when(F.col("_p") == 0, F.col("line_id"))).alias("_last0"),
        F.max(F.when(F.col("_p") == 1, F.col("line_id"))).alias("_last1"),
    )
    over_blocks = Window.partitionBy("chunk_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_enter", (F.coalesce(F.sum("_parity").over(over_blocks), F.lit(0)) % 2).cast("int"))
    blocks = blocks.withColumn("_last", F.when(F.col("_enter") == 0, F.col("_last0")).otherwise(F.col("_last1")))
    blocks = blocks.select("chunk_id", "_block", "_enter", F.max("_last").over(over_blocks).alias("_prior"))
    joined = df.join(blocks, ["chunk_id", "_block"], "inner")
    own = F.when(F.col("_enter") == 0, F.col("_s0")).otherwise(F.col("_s1"))
    return joined.select("line_id", "chunk_id", "text", F.coalesce(own, F.col("_prior")).alias("record_id"))


def _field_pattern(n_fields: int) -> str:
    # Possessive, so that a long field is matched in a loop and not by recursion.
    field = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
    return f"^{field}(?:,{field}){{{n_fields - 1}}}\\z"


def csv_records(lines: DataFrame, schema: T.StructType, block_lines: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Parse lines into typed records: ``(valid, quarantined)``.

    ``valid`` has ``line_id`` (of the record's first line) and the schema's
    fields; records equal to their chunk's header are dropped.  A record is
    valid if it has exactly ``len(schema)`` fields and every non-empty field
    parses as its declared type; empty fields are null.  ``quarantined``
    holds ``(line_id, chunk_id, record, reason)`` for the rest.  Only a file's
    last record can have an unclosed quote; it may hold the rest of the file,
    so it is quarantined without being assembled.  Lines are parsed once: the
    checked records are checkpointed before they are told apart.
    """
    starts = record_starts(lines, block_lines).where(F.col("record_id").isNotNull()).withColumn("_q", _quote_parity(F.col("text")))
    keys = ["chunk_id", "record_id"]
    # Partial counts joined back on the record key: a record that holds a large
    # share of a file is counted map-side, and adaptive execution splits its join partition.
    ends = starts.groupBy(*keys).agg((F.sum("_q") % 2 == 1).alias("_open"))
    unclosed = ends.where("_open")
    records = starts.join(ends.where(~F.col("_open")), keys).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("line_id", "text"))).alias("_parts")
    ).select(*keys, F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("record"))

    headers = chunk_headers(lines)
    records = records.join(headers, "chunk_id", "inner").where(F.col("record") != F.col("header"))

    n = len(schema.fields)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = F.from_csv(F.col("record"), as_text.simpleString(), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    shaped = F.col("record").rlike(_field_pattern(n))
    cols, ok = [], shaped
    for f in schema.fields:
        raw = F.col("_p")[f.name]
        raw = F.when(raw != "", raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            typed = raw.try_cast(f.dataType)
            ok = ok & (raw.isNull() | typed.isNotNull())
            cols.append(typed.alias(f.name))
    checked = materialize(
        records.select("chunk_id", F.col("record_id").alias("line_id"), "record", parsed.alias("_p"))
        .select("chunk_id", "line_id", F.struct(*cols).alias("_typed"), F.when(~ok, F.col("record")).alias("record"),
                shaped.alias("_shaped"), ok.alias("_ok")))
    valid = checked.where("_ok").select("line_id", "_typed.*")
    bad = checked.where(~F.col("_ok")).select(
        "line_id", "chunk_id", "record",
        F.when(~F.col("_shaped"), F.lit(f"not {n} well-formed fields")).otherwise(F.lit("a field does not parse as its type"))
        .alias("reason"),
    )
    open_bad = unclosed.select(
        F.col("record_id").alias("line_id"), "chunk_id", F.lit(None).cast("string").alias("record"),
        F.lit("a quote is never closed").alias("reason"),
    )
    return valid, bad.unionByName(open_bad)
