"""Folders of comma-separated text files, each with its own header line.

Large files are split for reading, so most tasks never see a header.  The
first line of every file is fetched on its own beforehand; files whose
headers put the wanted field at the same place are then read together, and
Spark's reader leaves out each file's first line and no other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.lines import field_from_right, strip_cr

#: Header lines fetched at a time.
FETCHES = 32
#: Characters that no text holds: the reader gives back whole lines, whatever quotes or commas are in them.
WHOLE_LINES = {"sep": "￿", "quote": "￾", "escape": "￾", "lineSep": "\n"}


def header_lines(spark: SparkSession, folder: str) -> dict[str, str]:
    """The first line of every file below ``folder``, by path; reads no more than that."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(uri: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = path.getFileSystem(conf).open(path)
        codec = codecs.getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        reader = jvm.java.io.BufferedReader(text)
        try:
            return path.toString(), reader.readLine() or ""
        finally:
            reader.close()

    files = spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()
    with ThreadPoolExecutor(FETCHES) as pool:
        return dict(pool.map(first_line, files))


def ragged_file_values(spark: SparkSession, folder: str, field: str) -> DataFrame:
    """``value``: the integers in ``field`` of all files, counted from the right of each file's header.

    Text fields may hold commas and line breaks.  Lines with too few fields and
    empty fields are left out; anything else that is not an integer fails the
    job, a repeated header line included.  Files without the field give nothing.
    """
    places: dict[int, list[str]] = {}
    for path, header in header_lines(spark, folder).items():
        names = header.rstrip("\r").split(",")
        if field in names:
            places.setdefault(len(names) - names.index(field), []).append(path)
    values = [
        spark.read.options(header=True, recursiveFileLookup=True, **WHOLE_LINES).schema("line string").csv(paths)
        .select(field_from_right(strip_cr(F.col("line")), F.lit(k), field).alias("value")).where(F.col("value").isNotNull())
        for k, paths in places.items()
    ]
    return reduce(DataFrame.unionByName, values, spark.createDataFrame([], "value bigint"))
