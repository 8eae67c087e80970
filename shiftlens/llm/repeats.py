"""Removal of passages that occur more than once in the corpus.

A passage repeats if a window of ``window`` consecutive words starts at two
places. Such windows are found with suffix trees, one per group of suffixes that
begin alike. A suffix is cut off after ``window`` words, since deeper nodes mark
no further words. Few suffixes reach a tree:

1. Every window is filed under its seed, the ``seed_words`` words in it with the
   smallest code, wherever in the window they stand. Equal windows hold the same
   seed at the same place, and neighbouring windows mostly share one, so a seed
   stands for a run of about fourteen suffixes. Below a seed that occurs once no
   window repeats, and its suffixes are dropped.
2. A run of suffixes covers a stretch of words. Equal stretches are combined
   before any suffix is sent: all their windows repeat, and one occurrence stands
   for them in the trees.
3. The remaining suffixes are counted by their first words, three quarters of a
   window. A suffix whose prefix occurs once is dropped. A prefix with more suffixes
   than fit one group is lengthened, up to the whole window.
4. Each group of whole prefixes becomes one task's trees. Suffixes below an inner
   node as deep as the window repeat; those of neighbouring places together cover
   the maximal repeats.

Each count is an aggregate followed by a join, so a passage held by a third of
all documents is combined before the shuffle and split like any skewed key.
Seeds, stretches, prefixes and words are compared by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.llm.staging import staged
from shiftlens.llm.words import Words, range_codes, slices, word_codes, words_of

WINDOW_WORDS = 35
SEED_WORDS = 8
PLACE_BITS = 28
RUN_COLUMNS = "doc long, twin long, seed long, stretch long, first int, n int"
GROUP_SUFFIXES = 50_000
BATCH_SUFFIXES = 65_536
PLACE = "doc long, twin long, first int, lone boolean"


def _least_place(codes: np.ndarray, span: int) -> np.ndarray:
    """For each position the place of the smallest of the ``span`` codes from there on."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, reach = (codes & ~low) | np.arange(len(codes), dtype=np.uint64), 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < span:
        least = np.minimum(least[: reach - span], least[span - reach :])
    return (least & low).astype(np.int64)


def runs_of(words: Words, codes: np.ndarray, window: int, seed_words: int) -> dict[str, np.ndarray]:
    """Runs of consecutive windows that share a seed: text, first window, number
    of windows, and the codes of the seed and of the stretch they cover."""
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.arange(max(0, len(codes) - window + 1))
    starts = starts[texts[starts] == texts[starts + window - 1]] if len(starts) else starts
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return {"text": none, "first": none, "n": none, "seed": none.view(np.uint64), "stretch": none.view(np.uint64)}
    at = np.arange(len(codes) - seed_words + 1)
    seeds = range_codes(codes, at, at + seed_words)
    places = _least_place(seeds, window - seed_words + 1)[starts]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(opens)
    n, first = np.diff(np.append(heads, len(starts))), starts[heads]
    return {"text": texts[first], "first": first, "n": n, "seed": seeds[places[heads]],
            "stretch": range_codes(codes, first, first + n + window - 1)}


def _runs(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(2)):
                part = batch.slice(at, to - at)
                words = words_of(part.column(2))
                found = runs_of(words, word_codes(words), window, seed_words)
                yield pa.record_batch([
                    part.column(0).take(pa.array(found["text"])), part.column(1).take(pa.array(found["text"])),
                    pa.array(found["seed"].view(np.int64)), pa.array(found["stretch"].view(np.int64)),
                    pa.array((found["first"] - words.first[found["text"]]).astype(np.int32)),
                    pa.array(found["n"].astype(np.int32))], names=["doc", "twin", "seed", "stretch", "first", "n"])

    return docs.select("doc", "twin", "text").mapInArrow(runs, RUN_COLUMNS)


def _prefixes(opened: DataFrame, lengths: list[int]) -> DataFrame:
    """The suffixes of the runs listed in each document's ``runs``, each with the
    codes of its prefixes of the given ``lengths``."""
    names = [f"prefix{k}" for k in range(len(lengths))]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            for at, to in slices(texts):
                part = batch.slice(at, to - at)
                words, runs = words_of(texts.slice(at, to - at)), part.column(3)
                codes = word_codes(words)
                text = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                runs = runs.flatten()
                first, n, lone = (runs.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                which = np.repeat(np.arange(len(first)), n)
                inner = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                starts, text = inner + words.first[text[which]], pa.array(text[which])
                yield pa.record_batch([
                    part.column(0).take(text), part.column(1).take(text), pa.array(inner.astype(np.int32)), pa.array(lone[which]),
                    *(pa.array(range_codes(codes, starts, starts + length).view(np.int64)) for length in lengths)],
                    names=["doc", "twin", "first", "lone", *names])

    return opened.mapInArrow(prefixes, ", ".join([PLACE, *(f"{name} long" for name in names)]))


def _suffixes(opened: DataFrame, begin: int, window: int, text_col: str) -> DataFrame:
    """The suffixes listed in each document's ``places`` with ``rest``, the codes of
    their words from ``begin`` up to ``window``."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).field(text_col)
            for at, to in slices(texts):
                part = batch.slice(at, to - at)
                words, places = words_of(texts.slice(at, to - at)), part.column(3)
                rests = np.lib.stride_tricks.sliding_window_view(word_codes(words), window - begin)
                text = np.repeat(np.arange(len(part)), np.diff(places.offsets.to_numpy()))
                places = places.flatten()
                starts = places.field(0).to_numpy() + words.first[text] + begin
                for low in range(0, len(starts), BATCH_SUFFIXES):
                    some, own = places.slice(low, BATCH_SUFFIXES), pa.array(text[low : low + BATCH_SUFFIXES])
                    rest = np.ascontiguousarray(rests[starts[low : low + BATCH_SUFFIXES]])
                    ends = np.arange(len(rest) + 1, dtype=np.int32) * np.int32(8 * (window - begin))
                    yield pa.record_batch([
                        part.column(0).take(own), part.column(1).take(own), *some.flatten(),
                        pa.Array.from_buffers(pa.binary(), len(rest), [None, pa.py_buffer(ends), pa.py_buffer(rest)])],
                        names=["doc", "twin", "first", "lone", "prefix", "rest"])

    return opened.mapInArrow(suffixes, f"{PLACE}, prefix long, rest binary")


def below_deep_nodes(prefixes: np.ndarray, rests: np.ndarray) -> np.ndarray:
    """Which suffixes hang below an inner node as deep as the suffixes are long.

    The trees are kept as their leaves in order and the depths at which neighbours
    part, counted in words below the prefix: an inner node is a run of leaves that
    part no sooner than at its depth."""
    leaves = np.column_stack([prefixes.view(np.uint64), rests])
    order = np.argsort(leaves.view(f"S{leaves.shape[1] * 8}").ravel(), kind="stable")
    leaves = leaves[order]
    same = leaves[1:] == leaves[:-1]
    depths = np.where(same.all(axis=1), leaves.shape[1], same.argmin(axis=1)) - 1
    deep = np.concatenate([[False], depths >= rests.shape[1], [False]])
    found = np.zeros(len(order), dtype=bool)
    found[order] = deep[1:] | deep[:-1]
    return found


def _tree_repeats(group: pa.Table) -> pa.Table:
    """Places of the group's suffixes that repeat, without those known to repeat before."""
    group = group.combine_chunks()
    rests = np.frombuffer(b"".join(group["rest"].to_pylist()), dtype=np.uint64).reshape(len(group), -1)
    found = below_deep_nodes(group["prefix"].to_numpy(), rests) & group["lone"].to_numpy()
    return group.select(["doc", "twin", "first"]).filter(pa.array(found))


def _repeated_suffixes(rows: DataFrame, stretches: DataFrame, window: int, group_suffixes: int, text_col: str) -> DataFrame:
    """Places of windows that repeat although their stretch doesn't."""
    lengths = sorted({window * 3 // 4, window * 7 // 8, window} - {0})
    opened = (stretches.select("one.*", F.expr("times = 1").alias("lone")).groupBy("doc", "twin")
              .agg(F.collect_list(F.struct("first", "n", "lone")).alias("runs")))
    left = staged(_prefixes(rows.join(opened, ["doc", "twin"]).select("doc", "twin", F.col("row")[text_col].alias("text"), "runs"), lengths))
    parts, total = [], 0
    for k in range(len(lengths) - 1):
        prefix = f"prefix{k}"
        sizes = staged(left.groupBy(prefix).agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
        fits = F.col("size") <= group_suffixes
        total += sizes.where(fits).agg(F.sum("size")).first()[0] or 0
        parts.append(left.select("doc", "twin", "first", "lone", F.col(prefix).alias("prefix"))
                     .join(sizes.where(fits).select(F.col(prefix).alias("prefix")), "prefix"))
        # Few prefixes are too common for one group; written apart, they are joined by their own size.
        left = left.join(staged(sizes.where(~fits).select(prefix)), prefix).drop(prefix)
    # A prefix as long as the window is the deep node itself.
    nodes = staged(left.groupBy(f"prefix{len(lengths) - 1}").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size"))
    found = left.where("lone").join(nodes, nodes.columns).select("doc", "twin", "first")
    if not parts:
        return found
    places = reduce(DataFrame.unionByName, parts).groupBy("doc", "twin").agg(
        F.collect_list(F.struct("first", "lone", "prefix")).alias("places"))
    # The same rows meet their marks in the same query, so the texts are shuffled once for both.
    suffixes = _suffixes(rows.join(places, ["doc", "twin"]).select("doc", "twin", "row", "places"), lengths[0], window, text_col)
    groups = F.expr(f"pmod(xxhash64(prefix), {total // group_suffixes + 1})")
    return found.unionByName(suffixes.groupBy(groups.alias("group")).applyInArrow(_tree_repeats, "doc long, twin long, first int"))


def _cut(marked: DataFrame, window: int, text_col: str) -> DataFrame:
    """Cut the words under the marked windows out of each text."""
    schema = (T.StructType([marked.schema["row"]]).add("kept", "string").add("n_words", "long")
              .add("n_removed", "long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = batch.column(0).field(text_col), batch.column(1)
            for at, to in slices(texts):
                part, own = texts.slice(at, to - at), marks.slice(at, to - at)
                words = words_of(part)
                counts = np.diff(words.first)
                text = np.repeat(np.arange(len(part)), np.diff(own.offsets.to_numpy()))
                own = own.flatten()
                first, n = (own.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
                first = first + words.first[text]
                depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + n + window - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                kept = part.to_pylist()
                for k in np.flatnonzero(removed):
                    kept[k] = _without(kept[k], words, gone, int(words.first[k]), int(words.first[k + 1]))
                yield pa.record_batch([batch.column(0).slice(at, to - at), pa.array(kept, pa.string()),
                                       pa.array(counts), pa.array(removed)], names=["row", "kept", "n_words", "n_removed"])

    return marked.select("row", "marks").mapInArrow(cut, schema)


def _without(text: str, words: Words, gone: np.ndarray, first: int, end: int) -> str:
    """``text`` without its words ``gone[first:end]`` and the blanks after each."""
    data = text.encode("utf-8", "surrogatepass")
    # The text's first word follows its leading blanks, which gives the text's place in the buffer.
    origin = int(words.starts[first]) - (len(data) - len(data.lstrip(b" \t\n\v\f\r")))
    flags = gone[first:end]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], flags, [True]]).astype(np.int8)))
    edges = np.append(words.starts[first:end], origin + len(data)) - origin
    return b"".join(data[edges[a] : edges[b]] for a, b in turns.reshape(-1, 2)).decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, seed_words: int = SEED_WORDS,
                    group_suffixes: int = GROUP_SUFFIXES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the document as a struct), ``kept`` (its text without repeated
    passages), ``n_words`` and ``n_removed`` for every document.

    A word goes if a window of ``window`` words over it also starts anywhere
    else, in the same document too, so all copies go. Windows are judged on the
    texts as given. Blanks between kept words stay. Null texts stay null and
    have no words; rows that repeat count as copies of each other. About
    ``group_suffixes`` suffixes share a task's memory."""
    if not 0 < seed_words <= window:
        raise ValueError("a seed has at least one word and fits the window")
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.coalesce(F.crc32(text_col), F.lit(-1)).alias("twin"),
                       F.struct("*").alias("row"))
    runs = _runs(rows.select("doc", "twin", F.col("row")[text_col].alias("text")), window, seed_words)
    # An aggregate is written before it is joined: only joins of plain shuffles are split where a key is hot.
    seeds = staged(runs.groupBy("seed", "stretch").agg(F.count(F.lit(1)).alias("times"))
                   .groupBy("seed").agg(F.sum("times").alias("all"), F.count(F.lit(1)).alias("branches"),
                                        F.max(F.struct("times", "stretch")).alias("common"))
                   .where("all > 1").select("seed", F.expr("branches > 1").alias("branching"),
                                            F.expr("if(common.times > 1, common.stretch, null)").alias("common")))
    live = staged(runs.join(seeds, "seed").withColumn("settled", F.coalesce(F.expr("stretch = common"), F.lit(False))).drop("common"))
    stretches = staged(live.where("branching").groupBy("seed", "stretch").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "twin", "first", "n")).alias("one")))
    whole = live.where("branching and not settled").join(
        stretches.where("times > 1").select("seed", "stretch"), ["seed", "stretch"])
    ranges = live.where("settled").unionByName(whole.select(live.columns)).select("doc", "twin", "first", "n")

    single = _repeated_suffixes(rows, stretches, window, group_suffixes, text_col).withColumn("n", F.lit(1))
    marks = ranges.unionByName(single).groupBy("doc", "twin").agg(F.collect_set(F.struct("first", "n")).alias("marks"))
    marked = rows.join(marks, ["doc", "twin"], "left").withColumn(
        "marks", F.coalesce("marks", F.array().cast("array<struct<first:int,n:int>>")))
    return _cut(marked, window, text_col)


def cut_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts; all rows and columns stay."""
    found = without_repeats(docs, window, id_col=id_col, text_col=text_col)
    return found.select(F.col("row").withField(text_col, F.col("kept")).alias("row")).select("row.*")


def passage_report(docs: DataFrame) -> DataFrame:
    """Word counts and a digest of the kept words, joined by one blank, of each document."""
    found = without_repeats(docs.select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
