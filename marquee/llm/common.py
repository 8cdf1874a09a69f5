"""Helpers shared by the corpus operators.

Input tables may carry any further columns. An operator packs each input row
into the struct column ``row`` (``packed``), works on columns of its own beside
it and spreads the row out again at the end (``unpacked``), so a column of the
input never clashes with one of the operator's. Where both have a column of the
same name, the operator's result stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Groups are numbered in this many slices, so that none is sorted in one task.
SLICES = 256


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The input rows as one struct column, with the named columns beside it."""
    return docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()])


def unpacked(df: DataFrame, *outputs: str) -> DataFrame:
    """The columns of ``row`` again, followed by the operator's ``outputs``."""
    taken = {name.lower() for name in outputs}
    names = [n for n in df.schema["row"].dataType.names if n.lower() not in taken]
    return df.select(*[F.col("row").getField(n).alias(n) for n in names], *outputs)


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sliced(by: Column) -> Column:
    """An even split of rows by a hash of ``by``."""
    return F.pmod(F.xxhash64(by), F.lit(SLICES)).cast("int")


def numbered(rows: DataFrame, sizes: DataFrame, group: list[str], parts: list[str],
             order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, ... without sorting a group in one task.

    ``parts`` are columns that split each group, in the order in which its parts
    follow each other; ``sizes`` has ``n``, the number of rows, for each group
    and part. Rows are numbered within their part in ``order`` and shifted by
    the size of the parts before it. Further columns of ``sizes`` come along.
    Group and part columns must not be null.
    """
    before = (Window.partitionBy(*group).orderBy(*parts)
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy(*group, *parts).orderBy(*order)
    return (rows.withColumn("nth", F.row_number().over(within))
            .join(starts, [*group, *parts])
            .withColumn(name, (F.col("start") + F.col("nth") - 1).cast("long"))
            .drop("start", "nth"))
