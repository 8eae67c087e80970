"""One order over a whole table, without a task that sorts or counts all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # of a row's place within its partition, as Spark numbers rows


def numbered(df: DataFrame, order: list[str], name: str, stage) -> DataFrame:
    """``df`` with its place in ``order``, from 1 without gaps, as column ``name``.

    Nulls come first, and equal rows in any order. Rows are cut into ranges, sorted within
    each and written by ``stage(name, frame)``, which gives them back. Then the sizes of the
    ranges before its own, one number per range, are added to each row's place."""
    place = F.monotonically_increasing_id()
    placed = stage("placed", df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", place))
    part = F.shiftright("__place", ROW_BITS)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    within = F.col("__place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.withColumn("__part", part).join(F.broadcast(offsets), "__part").select(
        (F.col("__before") + within + 1).alias(name), *df.columns)


def in_files(df: DataFrame, number: str, rows_per_file: int) -> DataFrame:
    """Rows numbered without gaps from 1, dealt to one partition per file in their order."""
    last = df.agg(F.max(number)).first()[0] or 0
    file = F.floor((F.col(number) - 1) / rows_per_file).cast("int")
    return df.repartitionById(max(1, -(-last // rows_per_file)), file).sortWithinPartitions(number)
