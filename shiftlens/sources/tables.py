"""Typed reads of the raw source tables.

Every job reads its inputs through :func:`read_source`, so all of them see the
same column names and types. A stored file whose columns differ from the
declared schema fails the read instead of being loaded with guessed types.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.sources.schemas import SCHEMAS, SOURCE_TABLES
from shiftlens.sources.sinks import list_data_files


class SchemaMismatchError(ValueError):
    """A stored table does not have the columns and types it is declared with."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    return stored.simpleString() == declared.simpleString()


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise if the stored columns are not exactly the declared ones."""
    stored_fields = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        kind = stored_fields.pop(field.name.lower(), None)
        if kind is None:
            problems.append(f"missing column {field.name}")
        elif not _same_type(kind, field.dataType):
            problems.append(f"{field.name} is {kind.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    problems.extend(f"undeclared column {extra}" for extra in stored_fields)
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


def stored_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas among a stored table's files.

    Spark takes a table's schema from one file. Where there are several, tasks read
    the footer of each. Where Arrow doesn't know the file system, Spark merges the
    footers instead, which shows other types and further columns but not missing ones."""
    files = [file for file, _ in list_data_files(spark, path)]
    if len(files) < 2:
        return [spark.read.parquet(path).schema]
    try:
        FileSystem.from_uri(_arrow_uri(files[0]))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return [spark.read.option("mergeSchema", True).parquet(path).schema]

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for file in batch.column(0).to_pylist():
                system, inner = FileSystem.from_uri(_arrow_uri(file))
                found.add(from_arrow_schema(pq.read_schema(inner, filesystem=system), prefer_timestamp_ntz=True).json())
            yield pa.record_batch([pa.array(sorted(found), pa.string())], names=["schema"])

    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(min(len(files), 1000))
    return [T.StructType.fromJson(json.loads(r["schema"]))
            for r in listed.mapInArrow(footers, "schema string").distinct().collect()]


def _arrow_uri(path: str) -> str:
    return "file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path


# Stored tables whose schema was already checked in this process, keyed by path,
# size and modification time, so a table that changes is checked again.
_CHECKED: set[tuple[str, int, int, str]] = set()


def _file_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return int(status.getLen()), int(status.getModificationTime())


def read_source(spark: SparkSession, root: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one source table with its declared schema, checking the stored one first."""
    declared = schema or SCHEMAS[name]
    path = table_path(root, name)
    key = (path, *_file_stamp(spark, path), declared.simpleString())
    if key not in _CHECKED:
        for stored in stored_schemas(spark, path):
            check_schema(name, stored, declared)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


class Sources:
    """Lazily read source tables of one folder, each read at most once per bundle."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]


def source_row_counts(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """One row per source table: its name and its row count, read with the declared schema.

    The counts are computed by one distributed aggregate per table and combined
    into a small table of (source_table, rows).
    """
    names = names or SOURCE_TABLES
    parts = [read_source(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("source_table"), F.col("rows").cast("bigint"))
             for name in names]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
