"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import scratch_dir

ROW = "_row"
PLACE = ["_file", "_line"]
PIECE = 1 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a table under the shared scratch folder and read it from there.

    Later steps read the stored rows, so a lost executor costs a reread and
    not a recomputation, and several readers see the same rows.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(df: DataFrame) -> DataFrame:
    """Number the rows, so that rows with equal ids stay apart, and write them once with their numbers.

    How a table is cut into splits depends on the cores present at that moment,
    so numbers made anew in each scan could differ. Every reader of the result
    sees the stored ones. Pass only the columns that are needed.
    """
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def with_place(df: DataFrame) -> DataFrame:
    """Add where each row stands in the file it was read from, the same in every scan however the files are split.

    So rows can be found again without writing their texts. Rows that don't
    come straight from files are written first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "rows")
    return df.withColumns({PLACE[0]: F.xxhash64("_metadata.file_path"), PLACE[1]: F.col("_metadata.row_index")})


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of a key's text, modulo ``divisor``: the fold of a row in held-out splits."""
    return F.crc32(F.col(key).cast("string")) % divisor


def pieces(data: bytes, size: int = PIECE) -> Iterator[bytes]:
    """Cut a text before spaces, so that pieces of little more than ``size`` bytes can be split into words one by one."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + size)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop]
        start = stop
