"""Quality score of documents from statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.llm.trees import BoostedTrees, fit
from shiftlens.llm.words import mix, range_codes, slices, word_codes, words_of

SAMPLE_ROWS = 20_000
ACCEPT_FROM = 0.3
# Classes of bytes that are counted; the rest of ASCII is class 0.
CLASSES = ("A-Z", "a-z", "0-9", ".,;:'\"()-", "!", "|", "#$%&*+/<=>@^_~`\\{}[]", "\n", " \t\r\v\f", "beyond ASCII")
_CLASS_OF = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(CLASSES[:-1], 1):
    _spelt = {"A-Z": range(65, 91), "a-z": range(97, 123), "0-9": range(48, 58)}.get(_members, _members.encode())
    _CLASS_OF[list(_spelt)] = _number
_CLASS_OF[128:] = len(CLASSES)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: length, shares of byte classes, mean word
    length, shares of distinct words, distinct word pairs and words equal to the
    word before. All are 0 for null and empty texts."""
    words, n = words_of(texts), len(texts)
    size, count = np.diff(words.offsets), np.diff(words.first)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * (len(CLASSES) + 1) + _CLASS_OF[words.data], minlength=n * (len(CLASSES) + 1))
    codes, text = word_codes(words), np.repeat(np.arange(n), count)

    def distinct(items: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, one = np.unique(items ^ mix(of.astype(np.uint64)), return_index=True)
        return np.bincount(of[one], minlength=n)

    at = np.arange(max(0, len(codes) - 1))
    at = at[text[at] == text[at + 1]] if len(at) else at
    pairs = range_codes(codes, at, at + 2)
    again = np.bincount(text[at[codes[at] == codes[at + 1]]], minlength=n) if len(at) else np.zeros(n)
    lengths = np.bincount(text, words.ends - words.starts, minlength=n)
    some = np.maximum(1, count)
    return np.column_stack([
        np.log1p(size), np.log1p(count), kinds.reshape(n, -1) / np.maximum(1, size)[:, None], lengths / some,
        distinct(codes, text) / some, distinct(pairs, text[at]) / np.maximum(1, count - 1), again / some])


def held_out(id_col: str = "doc_id") -> Column:
    """Whether labels of this id are kept from training: one id in five, and null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> BoostedTrees:
    """Trees for the 0/1 column ``label``, learnt from at most ``sample_rows``
    labelled documents, those with the smallest hash of their id. Labels of
    held-out ids are never read; an id with both labels counts as 0."""
    sample = (labels.where(~held_out(id_col) & F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
              .agg(F.min(label).alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(2)):
                part = batch.slice(at, to - at)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(list(statistics(part.column(2))))],
                                      names=["id", "label", "stats"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample's size is bounded by sample_rows, so it is sent to the documents.
    rows = (texts.join(F.broadcast(sample), "id").select("id", "label", "text")
            .mapInArrow(describe, f"id {labels.schema[id_col].dataType.simpleString()}, label int, stats array<double>")
            .groupBy("id").agg(F.min("label").alias("label"), F.min("stats").alias("stats")).toPandas().sort_values("id"))
    stats = np.array(rows["stats"].tolist()) if len(rows) else np.zeros((0, 1))
    return fit(stats, rows["label"].to_numpy(dtype=float))


def scored(docs: DataFrame, model: BoostedTrees, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """``row`` (the columns ``keep``, or all) and ``score`` of every document, the probability of label 1."""
    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(statistics(batch.column(1).slice(at, to - at))) for at, to in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([*found, np.zeros(0)]))], names=["row", "score"])

    return rows.mapInArrow(score, T.StructType([rows.schema["row"]]).add("score", "double"))


def accepted(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """The documents that score at least ACCEPT_FROM; all columns are kept."""
    return scored(docs, model, text_col=text_col).where(F.col("score") >= ACCEPT_FROM).select("row.*")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document, and whether its label was kept from training."""
    found = scored(docs, train(docs, labels), ["doc_id"]).select("row.doc_id", "score")
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))
