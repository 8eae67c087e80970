"""Packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shiftlens.llm.staging import staged
from shiftlens.llm.words import BLANK, slices

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 8
END_ID = 0
MERGED_PARTITIONS = 64  # partitions whose last open windows are merged by one task
ID_BYTES = 4
TOKENIZER_NAME = "byte_bpe_50k.json"

MEMORY = 800_000  # stretches whose ids are remembered
TEXT_BYTES = 8_000_000  # of texts that are tokenised together

# Kinds of bytes: 0 other ASCII, 1 letter or digit, 2 blank, 3 part of a wider character.
KIND = np.zeros(256, dtype=np.uint8)
KIND[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
KIND[BLANK] = 2
KIND[128:] = 3
# Whether a text is cut between two bytes, by 4 * kind of the first + kind of the second.
CUT = np.zeros(16, dtype=bool)
CUT[[4 * 1 + 0, 4 * 0 + 2, 4 * 1 + 2, 4 * 3 + 2]] = True
# Last two bytes of the wider blanks.
WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()[-2:]) for c in range(128, 0x3001) if chr(c).isspace()])

# Spark runs a task on every core, so the tokenizer needs no threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def stretches(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The parts of all texts between sure ends of tokens, and each text's first part (with one more at the end)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = KIND[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = CUT[4 * kinds[:-1] + kinds[1:]]
    wide = np.flatnonzero(begins[1:-1] & (kinds[:-1] == 3))  # last bytes of wider characters before a blank
    begins[wide[np.isin(data[wide - 1] * np.int64(256) + data[wide], WIDE_BLANKS)] + 1] = False
    begins[offsets] = True
    begins[-1] = True
    at = np.flatnonzero(begins)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
    return parts, np.searchsorted(at, offsets)


class TokenIds:
    """Ids of whole texts by a byte-level tokenizer file, as little-endian 32-bit numbers.

    Such a tokenizer never puts a character and the blank after it into one
    token, nor a letter or digit and a mark after it. So texts are cut there,
    each different stretch is encoded once, and its ids are remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.size[list(vocabulary.values())] = [len(t) for t in vocabulary]  # one character per byte
        self.known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        # Words after one blank can stand in one text, which is cut again by the sizes of its tokens.
        plain = [p for p in new if p[:1] == " " and p[1:] and p.strip() == p[1:]]
        ids = np.frombuffer(self._ids("".join(plain)), dtype="<u4")
        ends = np.cumsum([len(p.encode()) for p in plain], dtype=np.int64)
        cuts = (ID_BYTES * np.searchsorted(np.cumsum(self.size[ids]), ends, side="right")).tolist()
        data = ids.tobytes()
        self.known.update(zip(plain, (data[at:to] for at, to in zip([0, *cuts], cuts))))
        other = [p for p in new if p not in self.known]
        self.known.update(zip(other, self._all_ids(other)))

    def _all_ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, text: str) -> bytes:
        return self._all_ids([text])[0]

    def __call__(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of every text; a null text has none."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_string())
        texts = texts.cast(pa.large_string()).fill_null("")
        special = np.zeros(len(texts), dtype=bool)
        for mark in self.special:
            special |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        whole = {k: self._ids(texts[k].as_py()) for k in np.flatnonzero(special).tolist()}
        if whole:
            texts = pc.if_else(pa.array(special), "", texts)

        parts, first = stretches(texts)
        parts = parts.dictionary_encode()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MEMORY:
            self.known.clear()
        self._learn([p for p in different if p not in self.known])
        ids = list(map(self.known.__getitem__, different))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // ID_BYTES
        # Each part in turn takes its run of ids out of those of the different parts.
        codes = parts.indices.to_numpy()
        ends = np.zeros(len(codes) + 1, dtype=np.int64)
        np.cumsum(sizes[codes], out=ends[1:])
        shifts = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        taken = np.repeat(shifts, sizes[codes]) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(ids), dtype="<u4")[taken].tobytes()
        bounds = (ID_BYTES * ends[first]).tolist()
        return [whole.get(k) or data[at:to] for k, (at, to) in enumerate(zip(bounds, bounds[1:]))]


@cache
def token_ids(path: str) -> TokenIds:
    """One tokenizer for all tasks that a Python process runs."""
    return TokenIds(path)


class Packer:
    """Packs pieces online into windows of ``size`` tokens, with at most ``open_windows`` open at a time.

    A piece goes where it fits best. When it fits nowhere, its head fills up the
    fullest window, which is emitted, and the rest is placed anew."""

    def __init__(self, size: int, open_windows: int):
        self.size, self.open_windows = size, open_windows
        self.windows: list[list] = []  # [free tokens, pieces]

    def add(self, piece: tuple[int, int], length: int) -> Iterator[list[tuple]]:
        """Place a piece ``(owner, start)`` of ``length`` tokens; yields windows that are full, as lists of
        ``(owner, start, length)``."""
        owner, start = piece
        while length:
            if length >= self.size:
                yield [(owner, start, self.size)]
                start, length = start + self.size, length - self.size
                continue
            fits = [w for w in self.windows if w[0] >= length]
            if not fits and len(self.windows) < self.open_windows:
                fits = [[self.size, []]]
                self.windows += fits
            window = min(fits or self.windows, key=lambda w: w[0])
            taken = min(length, window[0])
            window[1].append((owner, start, taken))
            window[0] -= taken
            start, length = start + taken, length - taken
            if not window[0]:
                self.windows.remove(window)
                yield window[1]

    def rest(self) -> list[list[tuple]]:
        """The windows that are still open."""
        return [w[1] for w in self.windows]


def _rows(sequences: list[tuple], owners: dict[int, tuple], names: list[str]) -> list[list]:
    """Columns with one row per piece; ``owners`` holds (id, first token of the ids at hand, all ids, document length)."""
    columns: list[list] = [[] for _ in names]
    for number, pieces in sequences:
        offset = 0
        for owner, start, length in pieces:
            key, origin, ids, total = owners[owner]
            at = (start - origin) * ID_BYTES
            for column, value in zip(columns, (key, start, length, total, number, offset, ids[at : at + length * ID_BYTES])):
                column.append(value)
            offset += length
    return columns


def pack(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS,
         end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that
    sequence and ``ids`` (little-endian unsigned 32-bit token ids).

    A document is the tokens of its whole text and ``end_id``; a null text counts
    as empty. Every sequence is full, but for the last of each group of
    partitions. Each partition holds ``open_windows`` windows at most; what is
    left in them at its end is packed again, many partitions at a time."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = docs.schema[id_col].dataType
    columns = (T.StructType().add("doc_id", kind).add("start", "long").add("length", "long").add("doc_tokens", "long")
               .add("sequence_id", "long").add("offset", "long").add("ids", "binary"))
    names = columns.names

    def batch_of(columns_: list[list], key: pa.DataType) -> pa.RecordBatch:
        types = [key, *[pa.int64()] * 5, pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns_, types)], names=names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = token_ids(path), Packer(size, open_windows)
        number, key = TaskContext.get().partitionId() << 32, pa.int64()
        owners: dict[int, tuple] = {}
        seen = 0
        for batch in batches:
            key = batch.column(0).type
            for at, to in slices(batch.column(1), TEXT_BYTES):
                full = []
                for doc, ids in zip(batch.column(0).slice(at, to - at).to_pylist(), tokens(batch.column(1).slice(at, to - at))):
                    ids += end
                    owners[seen] = (doc, 0, ids, len(ids) // ID_BYTES)
                    for pieces in packer.add((seen, 0), len(ids) // ID_BYTES):
                        full.append((number, pieces))
                        number += 1
                    seen += 1
                yield batch_of(_rows(full, owners, names), key)
                waiting = {owner for pieces in packer.rest() for owner, _, _ in pieces}
                owners = {k: owners[k] for k in waiting}
        # Windows that are left over have no number yet.
        yield batch_of(_rows([(None, pieces) for pieces in packer.rest()], owners, names), key)

    def merge(frame: pa.Table) -> pa.Table:
        frame = frame.sort_by([("part", "ascending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        packer, full = Packer(size, 1), []
        owners = dict(enumerate(zip(*(frame.column(n).to_pylist() for n in ("doc_id", "start", "ids", "doc_tokens")))))
        for k, length in enumerate(frame.column("length").to_pylist()):
            full += packer.add((k, owners[k][1]), length)
        first = (2**30 + frame.column("part")[0].as_py() // MERGED_PARTITIONS) << 32
        return pa.Table.from_batches([batch_of(_rows([(first + k, p) for k, p in enumerate([*full, *packer.rest()])],
                                                     owners, names), frame.column("doc_id").type)])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = staged(texts.mapInArrow(fill, columns).withColumn("part", F.spark_partition_id()))
    left = pieces.where("sequence_id is null").groupBy((F.col("part") / MERGED_PARTITIONS).cast("int"))
    return pieces.where("sequence_id is not null").select(names).unionByName(left.applyInArrow(merge, columns))


def packing_report(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of :func:`pack` with a checksum in place of their ids."""
    return pack(docs, tokenizer_file).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                             "sequence_id", "offset")
