"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.session import new_run_token, shared_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back, so that a lost executor costs a reread
    and later steps don't repeat the work."""
    path = f"{shared_dir(df.sparkSession)}/staged/{new_run_token()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The row's id, or for a null id a code of its text beyond all usual ids."""
    beyond = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 2)
    return F.coalesce(F.col(id_col).cast("long"), beyond)


def real_id(key: Column) -> Column:
    """The id that :func:`row_key` was made from; null for a null id."""
    return F.when(key < F.lit(2**62), key)
