"""The records of CSV files whose quoted fields may hold line breaks, read by many tasks per file.

Spark hands out a file in byte ranges, cut at line ends, and a line end may lie within quotes.  Whether a range begins within
quotes depends on the number of quotes before it.  So one pass counts the quotes of each range, and a second one joins lines
to records, knowing how its range begins.  Only records that reach over the end of a range are put together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT_CONF = "spark.sql.files.minPartitionNum"
WHOLE, HEAD, TAIL = 0, 1, 2


def _ranges(lines: DataFrame) -> tuple[dict[int, tuple[int, int, bool]], bool]:
    """File number, place and whether it begins within quotes, for each byte range by its code.

    Also tells whether any range ends within quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    rows = lines.groupBy("code", "path", "start").agg(F.sum(quotes).alias("quotes")).orderBy("path", "start").collect()  # a row for each range
    found, file, path, total, cut = {}, -1, None, 0, False
    for place, row in enumerate(rows):
        if row.path != path:
            file, path, total = file + 1, row.path, 0
        found[row.code] = (file, place, total % 2 == 1)
        total += row.quotes
        cut |= total % 2 == 1
    if len(found) < len(rows):
        raise RuntimeError("two byte ranges share a code")
    return found, cut


def csv_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """One row, ``record``, for each record of the CSV files at ``path``, without blank lines and each file's header.

    Quotes must enclose whole fields and be doubled within them.  Files are cut into ranges alike in both passes because
    the number of ranges is fixed for the session, if it isn't already.
    """
    if not spark.conf.get(SPLIT_CONF, None):
        spark.conf.set(SPLIT_CONF, str(spark.sparkContext.defaultParallelism))
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *place).withColumn("code", F.xxhash64("path", "start"))
    ranges, cut = _ranges(lines)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records, kinds, code):
            file, place, _ = ranges[code]
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array(records, pa.string()), pa.array(kinds, pa.int32()), pa.array(np.full(n, file, np.int32)), pa.array(np.full(n, place, np.int64))],
                names=["record", "kind", "file", "place"],
            )

        current, open_lines, kind = None, [], WHOLE  # the record that is still open, and how it began
        heading = False  # whether the next record is the file's header
        for batch in batches:
            codes = batch.column("code").to_numpy()
            edges = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1), len(codes)]
            for low, high in zip(edges, edges[1:]):
                if low == high:
                    continue
                if codes[low] != current:
                    if open_lines:
                        yield rows(["\n".join(open_lines)], [HEAD if kind == HEAD else TAIL], current)
                    current = int(codes[low])
                    open_lines, kind = [], HEAD if ranges[current][2] else WHOLE
                    heading = header and batch.column("start")[low].as_py() == 0
                values = batch.column("value").slice(low, high - low)
                odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False) % 2 == 1
                inside = (np.cumsum(odd) + bool(open_lines or kind == HEAD)) % 2 == 1  # whether quotes are open after each line
                if not open_lines and kind == WHOLE and not inside.any():
                    values, heading = values.slice(int(heading)), False
                    yield rows(values, np.full(len(values), WHOLE), current)
                    continue
                records, kinds = [], []
                for line, still in zip(values.to_pylist(), inside.tolist()):
                    open_lines.append(line)
                    if not still:
                        if not heading:
                            records.append("\n".join(open_lines))
                            kinds.append(kind)
                        open_lines, kind, heading = [], WHOLE, False
                yield rows(records, kinds, current)
        if open_lines:
            yield rows(["\n".join(open_lines)], [HEAD if kind == HEAD else TAIL], current)

    joined = lines.select("value", "code", "start").mapInArrow(join, "record string, kind int, file int, place long")
    records = joined.where(F.col("kind") == WHOLE).select("record")
    if cut:
        parts = joined.where(F.col("kind") != WHOLE)
        number = F.sum((F.col("kind") == TAIL).cast("long")).over(Window.partitionBy("file").orderBy("place", "kind"))
        ordered = F.array_sort(F.collect_list(F.struct("place", "kind", "record")))
        parts = parts.withColumn("number", number).groupBy("file", "number").agg(F.array_join(ordered["record"], "\n").alias("record"))
        records = records.unionByName(parts.select("record"))
    record = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.select(record.alias("record")).where(F.trim("record") != "")
