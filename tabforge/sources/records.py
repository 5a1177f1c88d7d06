"""CSV records with line breaks inside quoted fields, read by many tasks.

Whether a line starts a record depends on all quotes before it in the file. So
each split of a file is scanned for both cases, starting outside and inside a
quoted field. The outcomes of the splits are then chained in file order, one
row a split, which tells where every split really starts. Only records of
several lines are shuffled, to put their lines together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.session import settled, ship_package

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'  # the inside of a quoted field; a doubled quote is one
_OPEN = rf'(?:"{_QUOTED}"[^,]*+,|[^",][^,]*+,|,)*+"{_QUOTED}'  # whole fields, then one left open
#: Lines that end inside a quoted field, by whether they start inside one.
STAYS_OPEN = (re.compile(_OPEN, re.DOTALL), re.compile(rf'{_QUOTED}(?:"[^,]*+,{_OPEN})?+', re.DOTALL))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's place in its split and, for both cases, the last record start so far and the state after it."""
    split, at = None, 0
    inside, start = [False, True], [-1, -1]
    for batch in batches:
        rows = []
        for line, file_name, block in zip(*[c.to_pylist() for c in batch.columns]):
            if (file_name, block) != split:
                split, at, inside, start = (file_name, block), 0, [False, True], [-1, -1]
            for case in (0, 1):
                if not inside[case]:
                    start[case] = at
                inside[case] = STAYS_OPEN[inside[case]].fullmatch(line) is not None
            rows.append((at, *start, *inside))
            at += 1
        found = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.bool_()] * 2)]
        if rows:
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=["line", "file_name", "block", "at", "start0", "start1", "open0", "open1"])


def _split_starts(lines: DataFrame) -> DataFrame:
    """(file_name, block, inside, lines_before, open_record): how each split starts.

    A split either ends in one state whatever it started in, keeps the state or
    swaps it. So a split starts in the last fixed state before it, swapped as
    often as splits since then swap.
    """
    order = Window.partitionBy("file_name").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ends = lines.groupBy("file_name", "block").agg(F.max("at").alias("last"), F.max_by(F.struct("start0", "start1", "open0", "open1"), "at").alias("end"))
    ends = ends.select("file_name", "block", (F.col("last") + 1).alias("n"), "end.*")
    swaps = ends.withColumn("swaps", F.sum((F.col("open0") & ~F.col("open1")).cast("int")).over(order))
    fixed = F.when(F.col("open0") == F.col("open1"), F.struct(F.col("open0").cast("int").alias("state"), "swaps"))
    known = swaps.select(
        "*", F.last(fixed, ignorenulls=True).over(before).alias("fixed"), F.coalesce(F.lag("swaps").over(order), F.lit(0)).alias("swapped"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
    )
    state = F.coalesce(F.col("fixed.state"), F.lit(0)) + F.col("swapped") - F.coalesce(F.col("fixed.swaps"), F.lit(0))
    known = known.withColumn("inside", state % 2 == 1)
    start = F.when(F.col("inside"), F.col("start1")).otherwise(F.col("start0"))
    started = F.when(start >= 0, F.col("lines_before") + start + 1)
    return known.select("file_name", "block", "inside", "lines_before", F.last(started, ignorenulls=True).over(before).alias("open_record"))


def records_of_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of every record of the CSV files below ``path``.

    ``line_no`` is the number of the record's first line, and ``line`` its
    text with the line breaks inside. Records end at a line feed, with or
    without a carriage return before it. Raises ``FileNotFoundError`` when the
    path does not exist.
    """
    try:
        text = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from err
        raise
    ship_package(spark)
    places = text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"))
    schema = "line string, file_name string, block long, at long, start0 long, start1 long, open0 boolean, open1 boolean"
    lines = settled(places.mapInArrow(_scan, schema), "csv-lines")
    found = lines.join(settled(_split_starts(lines), "csv-splits"), ["file_name", "block"])
    start = F.when(F.col("inside"), F.col("start1")).otherwise(F.col("start0"))
    found = found.select(
        "file_name", "line", (F.col("lines_before") + F.col("at") + 1).alias("own_no"),
        F.when(start >= 0, F.col("lines_before") + start + 1).otherwise(F.col("open_record")).alias("line_no"),
        F.when(F.col("inside"), F.col("open1")).otherwise(F.col("open0")).alias("open"),
    )
    alone = (F.col("own_no") == F.col("line_no")) & ~F.col("open")
    parts = F.array_sort(F.collect_list(F.struct("own_no", "line")))
    longer = found.where(~alone).groupBy("file_name", "line_no").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"))
    records = found.where(alone).select("file_name", "line_no", "line").unionAll(longer)
    return settled(records.withColumn("line", F.regexp_replace("line", "\r\\z", "")), "csv-records")
