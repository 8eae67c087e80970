"""Encoding and decoding of text with the pieces and scores of a SentencePiece model.

Encoding runs over the text once and keeps, for every boundary that a piece can
still start from, the best way to get there (Viterbi). In a unigram model that is
the way with the largest sum of scores. In a model of merges it is the only way whose
neighbouring pieces would not have been merged differently, which gives the pieces
that merging the whole text gives. Characters without a piece become their bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from shiftlens.llm.words import slices

MODEL_NAME = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a blank in pieces
MARKS = ".,;:!?"
UNKNOWN_PENALTY = 10.0  # below the worst piece, for each character without one
MEMORY = 1_200_000  # stretches whose ids are remembered
PAIR_MEMORY = 500_000  # pairs of pieces that were tested


class PieceCoder:
    """Encodes and decodes with one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.spelt: list[bytes] = []
        for k in range(model.vocab_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:-1], 16)
                self.bytes[value] = k
                self.spelt.append(bytes([value]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                self.spelt.append(b"")
            else:
                self.ids[piece] = k, model.get_score(k)
                self.spelt.append(piece.replace(BLANK, " ").encode())
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # by the last three characters, the longest piece that ends so
        for piece in self.ids:
            if len(piece) > 2:
                self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 0))
        self.unknown = min(score for _, score in self.ids.values()) - UNKNOWN_PENALTY
        # No piece spans these places, so every segmentation has a boundary there.
        self.cuts_at_blanks = not any(BLANK in p.lstrip(BLANK) for p in self.ids)
        self.lines_alone = not any("\n" in p for p in self.ids if len(p) > 1)
        self.marks_alone = not any(a.isalpha() and b in MARKS for p in self.ids for a, b in zip(p, p[1:]))
        # Scores of merges are their places in a list; those of a unigram model are logarithms.
        self.choose = self._merging if all(score == int(score) for _, score in self.ids.values()) else self._scoring
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the pair with the best score again and again, the leftmost of equals."""
        parts = list(text)
        while True:
            scores = [self.ids.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
            if not scores or (top := max(scores)) == -np.inf:
                return parts
            at = scores.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _merging(self, text: str, end: int, best: dict[int, float], back: dict[int, tuple[int, int]]) -> None:
        ids, fits = self.ids, self.fits
        longest = self.reach.get(text[end - 3 : end], 2) if end > 2 else 2
        for start in range(end - longest if end > longest else 0, end):
            piece = text[start:end]
            found = ids.get(piece)
            if found is None:
                if start < end - 1:
                    continue
                found = (-1,)
            if start:
                pair = text[back[start][0] : start], piece
                allowed = fits.get(pair)
                if allowed is None:
                    if len(fits) > PAIR_MEMORY:
                        fits.clear()
                    allowed = fits[pair] = self._merged(pair[0] + piece) == [*pair]
                if not allowed:
                    continue
            back[end] = start, found[0]
            best[end] = 0.0
            return

    def _scoring(self, text: str, end: int, best: dict[int, float], back: dict[int, tuple[int, int]]) -> None:
        top = -np.inf
        for start in range(max(0, end - self.longest), end):
            found = self.ids.get(text[start:end])
            if found is None:
                if start < end - 1:
                    continue
                found = -1, self.unknown
            if best[start] + found[1] > top:
                top, back[end] = best[start] + found[1], (start, found[0])
        best[end] = top

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` (blanks already replaced), part by part.

        Only boundaries that a piece can still start from are open. As soon as the
        best paths to all of them share a boundary, the ids before it are final;
        they are given out and forgotten."""
        longest, choose = self.longest, self.choose
        best, back = {0: 0.0}, {0: (0, -1)}
        done = 0
        for end in range(1, len(text) + 1):
            choose(text, end, best, back)
            best.pop(end - longest, None)
            if end - done >= 4 * longest and end % longest == 0 or end == len(text):
                shared = end if end == len(text) else self._shared(back, set(best), done)
                if shared > done:
                    yield self._path(text, back, done, shared)
                    for k in range(done + 1, shared):
                        del back[k]
                    done = shared

    @staticmethod
    def _shared(back: dict[int, tuple[int, int]], ends: set[int], done: int) -> int:
        """The last boundary on the best paths to all of ``ends``."""
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(max(done, back[last][0]))
        return ends.pop()

    def _path(self, text: str, back: dict[int, tuple[int, int]], start: int, end: int) -> list[int]:
        out: list[int] = []
        while end > start:
            before, piece = back[end]
            out += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[before:end].encode("utf-8", "surrogatepass"))]
            end = before
        return out[::-1]

    def _stretches(self, text: str) -> list[str]:
        if not self.cuts_at_blanks or "\0" in text:
            return [text]
        if self.lines_alone:
            text = text.replace("\n", "\0\n\0")
        if 2 * BLANK in text:
            return re.sub(f"(?<=[^{BLANK}]){BLANK}", f"\0{BLANK}", text).split("\0")
        return text.replace(BLANK, f"\0{BLANK}").split("\0")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers. An empty text has none; others start with a blank of their own."""
        if not text:
            return b""
        known, out = self.known, []
        for stretch in self._stretches(BLANK + text.replace(" ", BLANK)):
            found = known.get(stretch)
            out.append(self._learnt(stretch) if found is None else found)
        return b"".join(out)

    def _learnt(self, stretch: str) -> bytes:
        head = stretch.rstrip(MARKS) if self.marks_alone else stretch
        if head != stretch and head[-1:].isalpha():
            found = b"".join(self.known.get(s) or self._learnt(s) for s in (head, stretch[len(head):]))
        else:
            found = np.array([k for part in self.stream(stretch) for k in part], dtype="<u4").tobytes()
        if len(self.known) > MEMORY:
            self.known.clear()
        if len(stretch) <= 4 * self.longest:
            self.known[stretch] = found
        return found

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        data = b"".join(map(self.spelt.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return data[1:].decode("utf-8", "surrogatepass")


@cache
def coder(path: str) -> PieceCoder:
    """One coder for all tasks that a Python process runs."""
    return PieceCoder(path)


def encoded(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit piece ids of the whole
    text) and ``exact`` (whether they decode to the text) for every document.

    Null and empty texts have no ids. A text that holds U+2581 itself decodes with
    blanks in its place."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    schema = T.StructType().add("doc_id", docs.schema[id_col].dataType).add("ids", "binary").add("exact", "boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(path)
        for batch in batches:
            for at, to in slices(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(at, to - at).to_pylist()]
                ids = [pieces.encode(t) for t in texts]
                exact = [pieces.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.record_batch([batch.column(0).slice(at, to - at), pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())],
                                      names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def decoded(encodings: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows of ``doc_id`` and ``ids``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    schema = T.StructType([encodings.schema["doc_id"]]).add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [coder(path).decode(i or b"") for i in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return encodings.select("doc_id", "ids").mapInArrow(decode, schema)


def encoding_report(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Number and checksum of each document's ids, and whether they decode to its text."""
    return encoded(docs, model_file).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
                                            F.crc32("ids").alias("ids_crc32"), "exact")
