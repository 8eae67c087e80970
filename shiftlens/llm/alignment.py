"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes. Tokens by bytes are a sparse matrix for each of
them; the product of one with the transpose of the other holds the bytes that every
pair of tokens shares. Places where both have a boundary cut the tokens into groups,
and the product of tokens by groups gives the pairs of tokens within one group.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftlens.llm.staging import staged
from shiftlens.llm.words import slices

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
BEFORE_BLANK = re.compile(r"(?<=\S)(?= +[^ ])")  # blanks at a text's end stay with what is before them
DOUBLE_BLANK = re.compile(r" (?:(?<=\s )|\Z)|\A ")
MEMORY = 4_000_000  # links of stretches that are remembered
COMMON_PAIRS = 400_000  # fewer pairs of ids than this are sent to all tasks
B_BITS = 20  # of a pair's number, for the second id
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
LINKS = COUNTS.index("n_links")


@dataclass
class Csr:
    """A sparse matrix of whole numbers by compressed rows."""

    start: np.ndarray  # of every row in ``column`` and ``value``, and their length
    column: np.ndarray
    value: np.ndarray
    width: int

    def transposed(self) -> "Csr":
        order = np.argsort(self.column, kind="stable")
        start = np.searchsorted(self.column[order], np.arange(self.width + 1))
        rows = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        return Csr(start, rows[order], self.value[order], len(self.start) - 1)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Row products: each entry of a row adds a multiple of one of ``other``'s rows to the result's row."""
        sizes = np.diff(other.start)[self.column]
        rows = np.repeat(np.repeat(np.arange(len(self.start) - 1), np.diff(self.start)), sizes)
        before = np.cumsum(sizes) - sizes
        taken = np.arange(len(rows)) + np.repeat(other.start[self.column] - before, sizes)
        cells = rows * other.width + other.column[taken]
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], (np.repeat(self.value, sizes) * other.value[taken])[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        values = np.add.reduceat(values, first) if len(first) else values
        start = np.searchsorted(cells[first], np.arange(len(self.start)) * other.width)
        return Csr(start, cells[first] % other.width, values, other.width)


def _runs(ends: np.ndarray) -> Csr:
    """Rows that end at ``ends`` and hold one entry for each place before."""
    size = int(ends[-1]) if len(ends) else 0
    return Csr(np.concatenate([[0], ends]), np.arange(size), np.ones(size, dtype=np.int64), size)


def overlap(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[Csr, Csr, np.ndarray]:
    """For tokens that end at these bytes of one text: the bytes that each pair shares,
    the pairs within one group, and the groups' ends."""
    ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    in_a, in_b = (Csr(np.arange(len(e) + 1), np.searchsorted(ends, e), np.ones(len(e), dtype=np.int64), len(ends))
                  for e in (ends_a, ends_b))
    return _runs(ends_a) @ _runs(ends_b).transposed(), in_a @ in_b.transposed(), ends


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies use for bytes: printable ones stand for
    themselves, all others for the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns texts, each with a blank before it, under a byte-level and a SentencePiece tokenizer.

    No token of theirs goes from another character to a blank after it. So texts are cut
    there, and the alignments of these stretches are remembered."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their names inside a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_file)
        known = _byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.spelt_a = [b""] * (max(vocabulary.values()) + 1)
        for token, k in self.a.get_vocab(with_added_tokens=False).items():
            self.spelt_a[k] = bytes(known[c] for c in token) if known.keys() >= set(token) else b""
        self.spelt_b = [self._piece(k) for k in range(self.b.vocab_size())]
        if any(b" " in p.lstrip(b" ") for p in self.spelt_b) or max(map(len, (self.spelt_a, self.spelt_b))) > 1 << B_BITS:
            raise ValueError("the tokenizers have tokens that go on after a blank, or too many")
        self.sizes = [np.array(list(map(len, spelt))) for spelt in (self.spelt_a, self.spelt_b)]
        # Every id written out, first with what follows it within a group, then at the end of its side.
        self.names = [np.array([[f"{k}{mark}" for k in range(len(spelt))] for mark in ("," + end)], dtype=object)
                      for spelt, end in ((self.spelt_a, "|"), (self.spelt_b, ";"))]
        self._forget()

    def _piece(self, k: int) -> bytes:
        if self.b.is_byte(k):
            return bytes([int(self.b.id_to_piece(k)[3:-1], 16)])
        plain = not (self.b.is_control(k) or self.b.is_unknown(k) or self.b.is_unused(k))
        return self.b.id_to_piece(k).replace("▁", " ").encode() if plain else b""

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(COUNTS) + 1), dtype=np.int64)  # the last is 1 if the stretch isn't kept as it is
        self.pairs = np.zeros(0, dtype=np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Align stretches that can follow each other in one text."""
        text = "".join(stretches)
        data = text.encode()
        ids_a, ids_b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])  # it puts a blank before
        if not b"".join(map(self.spelt_a.__getitem__, ids_a)) == b"".join(map(self.spelt_b.__getitem__, ids_b)) == data:
            if len(stretches) > 1:
                for half in (stretches[: len(stretches) // 2], stretches[len(stretches) // 2 :]):
                    self._learn(half)
            else:
                self._keep(stretches, [""], np.array([[0] * len(COUNTS) + [1]]), self.pairs[:0])
            return
        ids = [np.array(ids_a), np.array(ids_b)]
        ends = [np.cumsum(sizes[k]) for sizes, k in zip(self.sizes, ids)]
        shared, grouped, common = overlap(*ends)
        pairs = (np.repeat(ids[0], np.diff(shared.start)) << B_BITS) + ids[1][shared.column]

        group = [np.searchsorted(common, e) for e in ends]
        written = np.concatenate([names[(e == common[g]).astype(int), k] for names, e, g, k in zip(self.names, ends, group, ids)])
        written = written[np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")].tolist()

        blanks = np.flatnonzero(np.frombuffer("\0".join([*stretches, ""]).encode(), dtype=np.uint8) == 0)
        stops = blanks - np.arange(len(blanks)) if len(blanks) == len(stretches) else np.cumsum([len(s.encode()) for s in stretches])
        at = [np.concatenate([[0], np.searchsorted(e, stops) + 1]) for e in (*ends, common)]  # first tokens and groups
        tokens = (at[0] + at[1]).tolist()
        counts = np.diff([*at, shared.start[at[0]], grouped.start[at[0]], np.zeros(len(at[0]), dtype=np.int64)], axis=1).T
        self._keep(stretches, ["".join(written[i:j]) for i, j in zip(tokens, tokens[1:])], counts, pairs)

    def _keep(self, stretches: list[str], groups: list[str], counts: np.ndarray, pairs: np.ndarray) -> None:
        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches))))
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = np.concatenate([self.pairs, pairs])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its COUNTS and its groups written out. Then the different pairs of ids that
        overlap, text after text: how many each text has, the pairs, and how often each occurs.
        A text that a tokenizer doesn't keep as it is has nothing."""
        cut = [BEFORE_BLANK.split(" " + t) if DOUBLE_BLANK.search(t) or "\0" in t else (" " + t).replace(" ", "\0 ").split("\0")[1:]
               if t else [] for t in texts]
        if len(self.pairs) > MEMORY:
            self._forget()
        new = set().union(*cut).difference(self.known)
        single = [s for s in new if s[-1:].isspace()]  # a blank after these would belong to them
        for stretch in single:
            self._learn([stretch])
        if joined := list(new.difference(single)):
            self._learn(joined)
        first = np.cumsum([0, *map(len, cut)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, first[-1])
        counts = np.diff(np.concatenate([np.zeros_like(self.counts[:1]), np.cumsum(self.counts[at], axis=0)])[first], axis=0)
        kept = counts[:, -1] == 0
        counts = counts[:, :-1] * kept[:, None]
        places = at.tolist()
        groups = ["".join(map(self.groups.__getitem__, places[i:j]))[:-1] if k else "" for i, j, k in zip(first, first[1:], kept)]

        at, owner = (x[np.repeat(kept, np.diff(first))] for x in (at, np.repeat(np.arange(len(texts)), np.diff(first))))
        sizes = self.counts[at, LINKS]
        begins = (np.cumsum(self.counts[:, LINKS]) - self.counts[:, LINKS])[at]
        taken = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        keys, times = np.unique((np.repeat(owner, sizes) << 2 * B_BITS) + self.pairs[taken], return_counts=True)
        return (counts, groups, np.bincount(keys >> 2 * B_BITS, minlength=len(texts)), keys & ((1 << 2 * B_BITS) - 1), times)


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks that a Python process runs."""
    return Aligner(byte_file, piece_file)


def aligned(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The alignment of every whole text, with a blank before it, under two tokenizers.

    Per document: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups``
    between common boundaries, of overlapping pairs of tokens ``n_links`` and of pairs
    within a group ``n_group_links``; ``groups``, written as ``a1,a2|b1;a3|b2``; the
    different ``pairs`` of overlapping ids (the first times 2^20 plus the second) and
    ``times``, how often each occurs. Texts that are null, empty or not kept by a
    tokenizer (such as those with U+2581) have no tokens. Repeated rows stay apart."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_file or os.path.join(folder, BYTE_TOKENIZER), piece_file or os.path.join(folder, PIECE_MODEL)
    schema = T.StructType().add("doc_id", docs.schema[id_col].dataType)
    for name in COUNTS:
        schema.add(name, "long")
    schema.add("groups", "string").add("pairs", T.ArrayType(T.LongType())).add("times", T.ArrayType(T.IntegerType()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts = aligner(*files)
        for batch in batches:
            for at, to in slices(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(at, to - at).to_pylist()]
                counts, groups, sizes, pairs, times = align_texts(texts)
                offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, kind)) for v, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.record_batch([batch.column(0).slice(at, to - at), *map(pa.array, counts.T), pa.array(groups, pa.string()),
                                       *lists], names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(align, schema)


def pair_counts(alignments: DataFrame) -> DataFrame:
    """Per pair of overlapping ids: the number of ``documents`` that hold it, and whether no
    other pair with the same first id is in more (``best``)."""
    counts = alignments.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    same_a = Window.partitionBy(F.shiftright("pair", B_BITS))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a))


def alignment_report(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Every document's alignment with a digest of its groups, the number of its links whose
    pair is the commonest for its first id (``n_best``), and the sum over its links of how
    many documents hold their pair (``count_sum``).

    Some pairs are in nearly every document, and there may be too many pairs to send to
    all tasks. So the common ones are sent: those that make up more than 1/COMMON_PAIRS of
    all entries, of which there are always fewer than COMMON_PAIRS. The rest, none of which
    is in many documents, are joined by a shuffle."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = staged(aligned(docs, byte_file, piece_file).select(F.monotonically_increasing_id().alias("row"), "doc_id", *COUNTS, digest,
                                                              "pairs", "times"))
    counts = staged(pair_counts(rows))
    share = (counts.agg(F.sum("documents")).first()[0] or 0) / COMMON_PAIRS
    common, rare = (counts.where(F.col("documents") > share), counts.where(F.col("documents") <= share))
    links = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    parts = [links.join(F.broadcast(common), "pair"),
             links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair")]
    sums = [p.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("times") * F.col("documents")).alias("count_sum")) for p in parts]
    sums = sums[0].unionByName(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
