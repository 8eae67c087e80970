"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from the pigeonring principle. Cut the 64 bits into m segments
on a ring. If two fingerprints differ in at most t bits, some segment starts a
chain in which the first l segments together differ in at most l * t / m bits,
for every l. The first segments of that chain are therefore equal, which makes
them a join key, and the later budgets drop most chance matches of the key
before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.components import components
from shiftlens.llm.staging import real_id, row_key, staged

BITS = 64
SHINGLE_SEED = 42
VOTE_ROWS = 65_536
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: bit k is set if more than half of its word
    shingles have bit k set in their hash. A text without words gives 0; one
    with fewer words than a shingle has one shingle, all of them."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    codes = np.array([digest(join(s), SHINGLE_SEED) for s in shingles], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(codes), VOTE_ROWS):
        part = codes[at : at + VOTE_ROWS]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(codes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(key, text_code, fingerprint)`` of every document, the fingerprint as a signed
    long. Key and text code together tell apart different texts that share an id."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                  names=["key", "text_code", "fingerprint"])

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.xxhash64(text_col).alias("text_code"), F.col(text_col).alias("text"))
    return rows.mapInArrow(prints, "key long, text_code long, fingerprint long")


def _turned(code: Column, bits: int) -> Column:
    """``code`` with its ring of bits turned so that bit ``bits`` comes first."""
    if not bits:
        return code
    return F.shiftrightunsigned(code, bits).bitwiseOR(F.shiftleft(code, BITS - bits))


def close_pairs(prints: DataFrame, max_distance: int, segments: int = 8) -> DataFrame:
    """Pairs ``(a, b)`` of the keys of distinct ``(key, fingerprint)`` rows whose
    fingerprints differ in 1 to ``max_distance`` bits."""
    width = BITS // segments
    if segments * width != BITS or not 0 < max_distance < segments:
        raise ValueError("segments must divide 64 and be more than the distance")
    budgets = [length * max_distance // segments for length in range(1, segments + 1)]
    equal = budgets.count(0)  # so many segments at the chain's start are equal
    low = lambda length: F.lit((1 << length * width) - 1 if length * width < BITS else -1).cast("long")
    rings = F.array(*(F.struct(F.lit(k).alias("turn"), _turned(F.col("fingerprint"), k * width).alias("ring"))
                      for k in range(segments)))
    chains = (prints.select("key", F.explode(rings).alias("r"))
              .select("key", "r.ring", F.col("r.turn"), F.col("r.ring").bitwiseAND(low(equal)).alias("head")))
    left = chains.select("turn", "head", F.col("key").alias("a"), F.col("ring").alias("ring_a"))
    right = chains.select("turn", "head", F.col("key").alias("b"), F.col("ring").alias("ring_b"))
    differ = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    near = F.col("a") < F.col("b")
    # The longest chain under each budget implies the shorter ones.
    for length in range(equal + 1, segments + 1):
        if length == segments or budgets[length] > budgets[length - 1]:
            near &= F.bit_count(differ.bitwiseAND(low(length))) <= budgets[length - 1]
    return left.join(right, (left.turn == right.turn) & (left["head"] == right["head"]) & near).select("a", "b").distinct()


def _first_rows(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, first)``: the least (key, text_code) among the rows that links reach from each fingerprint.

    Fingerprints are linked, not ids, so an id that repeats connects nothing."""
    classes = staged(prints.groupBy("fingerprint").agg(F.min(F.struct("key", "text_code")).alias("first")))
    if not max_distance:
        return classes
    linked = components(close_pairs(classes.select(F.col("fingerprint").alias("key"), "fingerprint"), max_distance))
    classes = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = staged(classes.groupBy("component").agg(F.min("first").alias("first")))
    return classes.drop("first").join(least, "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(key, fingerprint, component)`` for every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; the component is the smallest key that links reach.
    Equal fingerprints form one class that is compared once. Null and blank
    texts have fingerprint 0 and are linked like others. A null id counts as a
    key made from the text (see :func:`row_key`)."""
    prints = staged(with_fingerprints(docs, shingle_words, id_col, text_col))
    return prints.join(_first_rows(prints, max_distance), "fingerprint").select(
        "key", "fingerprint", F.col("first.key").alias("component"))


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each component one row with the
    smallest id stays. Different texts that share an id are judged apart. All
    columns are kept."""
    prints = staged(with_fingerprints(docs, shingle_words, id_col, text_col))
    first = _first_rows(prints, max_distance).select("first.*").distinct()
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.xxhash64(text_col).alias("text_code"), F.struct("*").alias("row"))
    return rows.join(first, ["key", "text_code"], "left_semi").dropDuplicates(["key", "text_code"]).select("row.*")


def simhash_report(docs: DataFrame) -> DataFrame:
    """Each document with its fingerprint in hexadecimal and its component's smallest id."""
    return near_duplicates(docs).select(
        real_id(F.col("key")).alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        real_id(F.col("component")).alias("component_id"))
