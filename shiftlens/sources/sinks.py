"""Writing results: published tables, run-stamped snapshots, delimited exports,
period backfills, compaction with a pointer swap, and per-file layout profiles.

All writes go through Spark's committed file output, one task per partition.
Nothing is collected to the driver except row counts, maxima and file
listings.
"""

from __future__ import annotations

import datetime as dt
import math

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.functions.dates import ts_text
from shiftlens.session import new_run_token

POINTER_PREFIX = "_published."
PARALLEL_FILE_BYTES = 128 * 1024 * 1024  # a parallel export splits no further than this


# --- file system helpers (Hadoop FileSystem through the JVM gateway) -----------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(file path, size) of the data files directly under a folder, hidden files skipped."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((status.getPath().toString(), int(status.getLen())))
    return out


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a folder, hidden ones skipped."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))]


def folder_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file: write it under a temporary name, then rename it.
    An existing file is never replaced."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{new_run_token()}")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# --- published tables -------------------------------------------------------------

def publish_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace the table stored under ``table_dir`` with ``df`` (a new version and a
    pointer to it; see :func:`publish_version`) and return the stored table."""
    return df.sparkSession.read.parquet(publish_version(df, table_dir))


def publish_view(df: DataFrame, group: str, name: str, alias: str | None = None) -> str:
    """Expose a result to SQL as ``group__name`` (or the alias) and return the name."""
    view = alias or f"{group}__{name}"
    df.createOrReplaceTempView(view)
    return view


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small CSV with a header, double-quoted fields that may hold commas, and
    declared column types; empty fields are NULL."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").schema(schema).csv(path))


# --- versioned tables with an atomic pointer ----------------------------------------

def publish_version(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version folder under ``table_dir``, then publish a pointer
    file naming it. Readers take the newest pointer, so they see the old version or
    the new one, never a mix, and nothing is deleted or overwritten."""
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    version = f"v-{stamp}-{new_run_token()}"
    root = table_dir.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{root}/{version}", partitionBy=partition_by)
    write_text_file(spark, f"{root}/{POINTER_PREFIX}{version}", version)
    return f"{root}/{version}"


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest published version, or None if there is none."""
    root = table_dir.rstrip("/")
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    pointers = sorted(n for n in names if n.startswith(POINTER_PREFIX) and ".tmp-" not in n)
    return f"{root}/{pointers[-1][len(POINTER_PREFIX):]}" if pointers else None


def read_version(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(path)


def superseded_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of all versions but the newest published one, for whoever clears storage.
    Unfinished versions are among them, so call it while nothing writes to the table."""
    newest = current_version_path(spark, table_dir)
    root = table_dir.rstrip("/")
    return sorted(f"{root}/{name}" for name in folder_names(spark, root) if name.startswith("v-") and f"{root}/{name}" != newest)


BUCKET_WRITERS = 8  # tasks that may write one bucket


def publish_keyed(df: DataFrame, name: str, table_dir: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in ``buckets`` by a hash of ``key`` and publish it in the catalog as ``name``.

    Tables stored with equal keys and numbers of buckets are joined or grouped by that key
    without moving their rows. Each time a new table is written and the view ``name`` is
    pointed at it, so readers see the old copy or the new one. A key with very many rows
    makes its bucket large; up to BUCKET_WRITERS tasks share writing it."""
    spark = df.sparkSession
    version = f"{name}_{new_run_token()}"
    dealt = df.repartition(buckets * BUCKET_WRITERS, F.pmod(F.hash(key), F.lit(buckets)), F.pmod(F.xxhash64(*df.columns), F.lit(BUCKET_WRITERS)))
    (dealt.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", f"{table_dir.rstrip('/')}/{version}")
     .saveAsTable(version))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


def target_file_count(total_bytes: int, target_file_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / max(1, target_file_bytes)))


def compact_table(df: DataFrame, table_dir: str, sort_keys: list[str], input_bytes: int,
                  target_file_bytes: int = 128 * 1024 * 1024, table_name: str | None = None) -> DataFrame:
    """Rewrite a table into about ``input_bytes / target_file_bytes`` files, each
    sorted by ``sort_keys``, and swap it in (see :func:`publish_version`).

    Range partitioning on the full sort key spreads even a single very large
    leading key over several files. With ``table_name`` the new version is
    registered in the catalog and its statistics are recomputed.
    """
    n = target_file_count(input_bytes, target_file_bytes)
    keyed = [F.col(k) for k in sort_keys]
    rewritten = df.repartitionByRange(n, *keyed).sortWithinPartitions(*keyed)
    path = publish_version(rewritten, table_dir)
    spark = df.sparkSession
    if table_name:
        if spark.catalog.tableExists(table_name):  # readers by name see the old copy or the new one
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{path}'")
        else:
            spark.catalog.createTable(table_name, path=path, source="parquet")
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS")
    return spark.read.parquet(path)


def table_layout_profile(spark: SparkSession, path: str, sort_key: list[str]) -> DataFrame:
    """Per data file of a Parquet table: rows, bytes, columns, the share of rows
    that sort before the previous row of the same file (by ``sort_key``), and the
    skew of the largest over the smallest file. Each file is scanned by its own
    tasks; the ordering test looks at neighbouring rows of one file only."""
    df = spark.read.parquet(path)
    n_cols = len(df.columns)
    rows = df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_bytes"),
                     F.col("_metadata.row_index").alias("__row"),
                     F.struct(*[F.col(k) for k in sort_key]).alias("__key"))
    spec = Window.partitionBy("file_path").orderBy("__row")
    rows = rows.withColumn("__prev", F.lag("__key").over(spec))
    per_file = rows.groupBy("file_path", "file_bytes").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__key") < F.col("__prev"), F.lit(1))).alias("__unsorted"))
    totals = per_file.agg(F.max("file_bytes").alias("__max"), F.min("file_bytes").alias("__min"))
    from shiftlens.operators.joins import attach_totals
    # One table-wide figure on every file row: a one-row broadcast attachment.
    out = attach_totals(per_file, totals)
    return out.select(
        "file_path", F.col("rows").cast("bigint"), F.col("file_bytes").cast("bigint"),
        F.lit(n_cols).cast("int").alias("columns"),
        F.when(F.col("rows") > 0, F.col("__unsorted") * 100.0 / F.col("rows")).otherwise(0.0)
        .alias("pct_unsorted"),
        F.when(F.col("__min") > 0, F.col("__max") / F.col("__min")).alias("skew_max_over_min"))


# --- snapshots ----------------------------------------------------------------------

def snapshot_append(df: DataFrame, path: str, date_col: str = "date",
                    run_col: str = "invocation_uuid") -> None:
    """Append one run's rows under ``date=.../invocation_uuid=...``. Rewriting the same
    run id replaces only that run's partition (dynamic partition overwrite); other
    runs, also on the same date, stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col, run_col).parquet(path)


def read_snapshot_run(spark: SparkSession, path: str, date, run_id: str, date_col: str = "date",
                      run_col: str = "invocation_uuid", schema: T.StructType | None = None) -> DataFrame:
    """One run's rows of a snapshot table, reading only that run's partition. Key
    columns come first, and the run id stays the text it was given as. A run that
    wrote no rows reads as empty when ``schema`` is given."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    declared = _text_runs(schema or spark.read.parquet(path).schema, run_col)
    df = spark.read.schema(declared).parquet(path).where(
        (F.col(run_col) == F.lit(str(run_id))) & (F.col(date_col) == F.lit(date)))
    return _keys_first(df, ("key", date_col, run_col))


def _text_runs(schema: T.StructType, run_col: str) -> T.StructType:
    """``schema`` with run ids as text: Spark would read an id such as 0012 from its folder's name as a number."""
    return T.StructType([T.StructField(run_col, T.StringType()) if f.name == run_col else f for f in schema.fields])


def _keys_first(df: DataFrame, key_cols) -> DataFrame:
    first = [c for c in key_cols if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def read_snapshots(spark: SparkSession, path: str, key_cols: list[str] = ("key", "date", "invocation_uuid")
                   ) -> DataFrame:
    """All stored snapshot rows; columns are the union over runs (schema merge), a
    column added later being NULL in older runs. Key columns come first."""
    merged = spark.read.option("mergeSchema", True).parquet(path).schema
    return _keys_first(spark.read.schema(_text_runs(merged, key_cols[-1])).parquet(path), key_cols)


# --- delimited exports ----------------------------------------------------------------

def _field_text(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return ts_text(c)
    if isinstance(kind, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(kind, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def delimited_lines(df: DataFrame, delimiter: str = ",", null_as: str = "", escape: bool = True,
                    add_quotes: bool = False) -> DataFrame:
    """One text line per row: fields in column order joined by ``delimiter``, NULL as
    ``null_as``; with ``escape`` a delimiter, backslash or newline inside a value gets
    a backslash before it."""
    fields = []
    for f in df.schema.fields:
        text = _field_text(F.col(f"`{f.name}`"), f.dataType)
        if escape:
            pattern = "([\\\\\\n\\r" + "".join("\\" + ch for ch in delimiter) + "])"
            text = F.regexp_replace(text, pattern, "\\\\$1")
        if add_quotes:
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(text, F.lit(null_as)))
    return df.select(F.concat_ws(delimiter, *fields).alias("value"))


def export_table(df: DataFrame, path: str, where: Column | str | None = None, delimiter: str = ",",
                 header: bool = False, null_as: str = "", escape: bool = True, add_quotes: bool = False,
                 max_file_bytes: int = 6 * 1024 ** 3, parallel: bool = True, overwrite: bool = False,
                 manifest: bool = False, compression: str | None = None) -> list[str]:
    """Export rows meeting ``where`` as delimited text files under ``path``.

    No file exceeds the byte limit (before compression) by more than one row. A
    parallel export makes more and smaller files where the input has several
    partitions; ``parallel=False`` makes as few as the limit allows. With
    ``header`` every file starts with the column names. With ``manifest`` a
    ``_manifest.json`` lists the files. Returns the written file paths.
    """
    rows = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    lines = delimited_lines(rows, delimiter, null_as, escape, add_quotes)
    head = delimiter.join(rows.columns) if header else None
    writer = _one_file_each(lines, max_file_bytes, head, parallel).write.mode("overwrite" if overwrite else "errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    spark = df.sparkSession
    files = [p for p, _ in list_data_files(spark, path)]
    if manifest:
        import json
        write_text_file(spark, f"{path.rstrip('/')}/_manifest.json",
                        json.dumps({"entries": [{"url": f, "mandatory": True} for f in files]}, indent=1))
    return files


def _one_file_each(lines: DataFrame, max_bytes: int, head: str | None, parallel: bool) -> DataFrame:
    """The lines dealt to one partition per output file, in their order.

    A line belongs to the file in which its first byte falls when all lines are
    laid end to end. Only the bytes of each input partition reach the driver. An
    input whose partitions change when it is read again makes files of less even
    size, but loses no line."""
    size = F.octet_length("value") + 1
    sizes = lines.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(size).alias("bytes")).orderBy("part").collect()
    starts, total = [], 0
    for part, n_bytes in sizes:
        starts.append((part, total))
        total += n_bytes
    room = max(1, max_bytes - (len(head.encode()) + 1 if head else 0))
    if parallel and sizes:
        room = min(room, max(total // len(sizes), PARALLEL_FILE_BYTES))
    offsets = lines.sparkSession.createDataFrame(starts, "part int, offset long")
    rows = lines.select("value", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    upto = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce("offset", F.lit(0)) + F.sum(size).over(upto) - size
    placed = rows.join(F.broadcast(offsets), "part", "left").withColumn("start", start).select(
        "value", "start", F.floor(F.col("start") / room).cast("int").alias("file"))
    if head is not None:
        heads = placed.select("file").distinct().select(F.lit(head).alias("value"), F.lit(-1).alias("start"), "file")
        placed = placed.unionByName(heads)
    files = max(1, math.ceil(total / room))
    return placed.repartitionById(files, "file").sortWithinPartitions("start").select("value")


def export_frame(df: DataFrame, path: str, fmt: str = "csv", where: Column | str | None = None,
                 partition_by: list[str] | None = None, header: bool = False, delimiter: str = ",",
                 null_as: str = "", compression: str | None = None, max_records_per_file: int | None = None,
                 overwrite: bool = False) -> None:
    """Export rows meeting ``where`` as quoted CSV or Parquet, optionally partitioned
    by columns; for the escaped delimited text of the warehouse use :func:`export_table`."""
    rows = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    writer = rows.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (writer.option("header", header).option("sep", delimiter).option("nullValue", null_as)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    else:
        raise ValueError("fmt must be 'csv' or 'parquet'")


def export_snapshot(df: DataFrame, root: str, table: str, run_id: str, load_mode: str = "drop",
                    run_col: str = "invocation_uuid") -> list[str]:
    """Export one run's rows of a snapshot table: pipe-delimited with a header,
    files of at most 5 MB and a manifest, under ``root/run_id/table__mode__``. An
    earlier export of the same run is replaced."""
    if load_mode not in ("append", "drop"):
        raise ValueError("load_mode must be 'append' or 'drop'")
    folder = quote(run_id, safe="")  # file systems refuse some characters, such as colons
    path = f"{root.rstrip('/')}/{folder}/{table}__{load_mode}__"
    return export_table(df, path, where=F.col(run_col) == F.lit(run_id), delimiter="|", header=True,
                        max_file_bytes=5 * 1024 * 1024, overwrite=True, manifest=True)


# --- period backfill ---------------------------------------------------------------

def period_bounds_list(start: dt.datetime, stop: dt.datetime, period: str = "week",
                       resume_after: dt.datetime | None = None) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open periods ``(lo, hi]`` from ``start``, each one ``period`` long, the last
    cut at ``stop`` minus 1 ms; with ``resume_after`` loading starts after it."""
    step = {"day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1), "hour": dt.timedelta(hours=1)}[period]
    cap = stop - dt.timedelta(milliseconds=1)
    lo = start
    out = []
    while lo < cap:
        hi = min(lo + step, cap)
        a = lo if resume_after is None else max(lo, resume_after)
        if a < hi:
            out.append((a, hi))
        lo = lo + step
    return out


def period_backfill(build, target_dir: str, ts: str, start: dt.datetime, stop: dt.datetime,
                    spark: SparkSession, period: str = "week", full_refresh: bool = False,
                    include_start: bool = False) -> int:
    """Load ``build(lo, hi)`` (rows with ``lo < ts <= hi``) into the versioned table
    ``target_dir``, one committed append per period, resuming after the newest
    ``ts`` already loaded. Rows exactly at ``start``, and late rows at or before the
    newest loaded value, are not loaded. ``full_refresh`` starts a new, empty
    version first. Returns the number of periods loaded."""
    current = current_version_path(spark, target_dir)
    resume = None
    if full_refresh or current is None:
        current = publish_version(build(start, start).limit(0), target_dir)
    else:
        resume = spark.read.parquet(current).agg(F.max(ts).alias("m")).first()["m"]
    loaded = 0
    for lo, hi in period_bounds_list(start, stop, period, resume):
        batch = build(lo, hi)
        if include_start and resume is None and lo == start:
            batch = batch.unionByName(build(lo - dt.timedelta(microseconds=1), lo))
        batch.write.mode("append").parquet(current)
        loaded += 1
    return loaded


def dated_backfill(build, target_dir: str, clocks: list, spark: SparkSession, full_refresh: bool = False) -> DataFrame:
    """Load ``build(clock)``, whose rows all carry the clock's ``ds``, for every clock
    into the versioned table ``target_dir`` and return the whole table.

    Each date is committed by itself as one folder, so a date is there completely or
    not at all, and a repeated run loads only those that are missing.
    ``full_refresh`` starts a new, empty version first."""
    schema = build(clocks[0]).schema
    current = current_version_path(spark, target_dir)
    if full_refresh or current is None:
        current = publish_version(spark.createDataFrame([], schema), target_dir, partition_by="ds")
    for clock in clocks:
        if not path_exists(spark, f"{current}/ds={clock.ds_value}"):
            (build(clock).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ds").parquet(current))
    return spark.read.schema(schema).parquet(current).select(schema.names)


def between_bounds(df: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with ``lo < ts <= hi`` (zoneless literals)."""
    lo_c = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_c = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.where((F.col(ts) > lo_c) & (F.col(ts) <= hi_c))


# --- finding tables by name ------------------------------------------------------------

def _like_to_regex(pattern: str) -> str:
    import re
    out = ""
    for ch in pattern:
        out += ".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
    return "^" + out + "$"


def matching_tables(spark: SparkSession, pattern: str, exclude: list[str] = (),
                    database: str | None = None, database_pattern: str | None = None) -> list[str]:
    """Catalog tables and views whose name matches a case-insensitive LIKE pattern
    (``%`` any text, ``_`` one character), minus the excluded names, sorted. With
    ``database_pattern`` every matching database is searched and names come back
    qualified (``db.table``); otherwise ``database`` (or the current one) is used
    and temporary views are included."""
    import re
    rx = re.compile(_like_to_regex(pattern.lower()))
    dropped = {e.lower() for e in exclude}
    if database_pattern is None:
        names = [t.name for t in spark.catalog.listTables(database) if rx.match(t.name.lower())]
        return sorted(n for n in names if n.lower() not in dropped)
    drx = re.compile(_like_to_regex(database_pattern.lower()))
    found = []
    for db in spark.catalog.listDatabases():
        if drx.match(db.name.lower()):
            found += [f"{db.name}.{t.name}" for t in spark.catalog.listTables(db.name)
                      if not t.isTemporary and rx.match(t.name.lower()) and t.name.lower() not in dropped]
    return sorted(found)


def scan_matching_tables(spark: SparkSession, pattern: str, exclude: list[str] = (),
                         include_columns: list[str] | None = None, exclude_columns: list[str] | None = None,
                         source_column: str = "_source_table", database_pattern: str | None = None) -> DataFrame:
    """Read every matching table as one, over the union of their columns."""
    from shiftlens.operators.sets import union_tables
    names = matching_tables(spark, pattern, exclude, database_pattern=database_pattern)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    return union_tables([(n, spark.table(n)) for n in names], include=include_columns,
                        exclude=exclude_columns, source_column=source_column)
