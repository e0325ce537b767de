"""CSV readers and writers with RFC 4180 quoting.

Quotes inside quoted fields are doubled (``escape='"'``), leading and
trailing spaces are kept, and multi-line values are read with ``multiLine``.
A file with multi-line values is read whole by one task, so tables of texts are
written in many files of bounded length, which are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import materialize, new_work_path

RFC4180 = {"quote": '"', "escape": '"'}
#: Records of free text in one file: about 25 MB of guest reviews.
TEXTS_PER_FILE = 50_000
#: Blocks of files joined by broadcast at most (about 200 bytes each).
BROADCAST_BLOCKS = 100_000


def write_csv(df: DataFrame, path: str, quote_all: bool = False, records_per_file: int = 0) -> str:
    """Write ``df`` with a header line, one file per task, or more with ``records_per_file`` (0: no bound).

    Fields holding a comma, quote or line break are always quoted.  Spark's
    writer does not quote a value only because of leading or trailing
    spaces (it keeps them), so ``quote_all`` quotes every field for readers
    that trim unquoted values; empty strings and nulls then both read back
    as null.
    """
    (
        df.write.mode("errorifexists")
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                 quoteAll=quote_all, maxRecordsPerFile=records_per_file, **RFC4180)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multi_line: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV with a header: types from ``schema`` if given, else inferred."""
    reader = spark.read.options(header=True, multiLine=multi_line, mode=mode, **RFC4180)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (reads one line)."""
    return spark.read.options(header=True, **RFC4180).csv(path).columns


def read_csv_typed(spark: SparkSession, path: str, types: dict[str, T.DataType]) -> DataFrame:
    """Read CSV with a header using the header's names and an explicit schema.

    Columns named in ``types`` get that type, the others are strings; no
    inference pass over the data is needed.
    """
    names = header_of(spark, path)
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
    return read_csv(spark, path, schema)


def read_labelled_csv(spark: SparkSession, path: str, line: str | None = None) -> DataFrame:
    """All-numeric CSV into ``(features array<double>, label double)``, after the row number ``line`` if named.

    The header names the columns; every value is read as a double with an
    explicit schema, the last column is the label.  A non-numeric value
    fails the read (``FAILFAST``) and a missing one fails the projection.
    """
    names = header_of(spark, path)
    if len(names) < 2:
        raise ValueError("a labelled CSV needs at least one feature column and a label")
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    df = read_csv(spark, path, schema, multi_line=False, mode="FAILFAST")
    missing = F.lit(False)
    for n in names:
        missing = missing | F.col(f"`{n}`").isNull()
    guard = F.when(missing, F.raise_error(F.lit("missing value in labelled CSV")))
    row = [
        F.coalesce(guard.cast("array<double>"), F.array(*[F.col(f"`{n}`") for n in names[:-1]])).alias("features"),
        F.coalesce(guard.cast("double"), F.col(f"`{names[-1]}`")).alias("label"),
    ]
    return with_line_numbers(df, row, line) if line else df.select(*row)


def with_line_numbers(scan: DataFrame, values: list[Column | str], column: str = "line") -> DataFrame:
    """``values`` of a file scan, after the rows' numbers 1, 2, ... in the order of the file.

    ``scan`` is what :func:`read_csv` returns for values without line breaks.
    Large files are read in blocks by many tasks, in no particular order, so a
    row is numbered by its place within its block plus the rows of all blocks
    before it.  Several files count on in the order of their part numbers, else
    of their names.  The rows are stored once, so that a block read again after
    a failure cannot change numbers already given.
    """
    spark = scan.sparkSession
    marked = scan.select(
        *values, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    path = new_work_path(spark, "numbered-rows")
    marked.write.parquet(path)
    rows = spark.read.schema(marked.schema).parquet(path)
    # One row per block of a file.
    part = F.regexp_extract("_file", r"/part-(\d+)[^/]*$", 1).try_cast("int")
    before = Window.orderBy(part, "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    blocks = materialize(blocks.select(
        "_file", "_block", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    few = blocks.count() <= BROADCAST_BLOCKS
    numbered = rows.join(F.broadcast(blocks) if few else blocks, ["_file", "_block"])
    return numbered.withColumn("_id", F.col("_id") + F.col("_shift")).select(
        F.col("_id").alias(column), *(f"`{c}`" for c in marked.columns[:len(values)]))
