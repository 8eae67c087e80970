"""Token alignment against a walk over both lists of whole-text tokens, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftlens.llm import alignment

DRAW = random.Random(3)
WORDS = ["river", "Stöne", "über-all", "walks,", "on.", "été", "4200", "don't", "неделя", "数学", "a"]
TEXTS = [None, "", " ", "\n", "é", "a▁b", "▁", "<|endoftext|> and <s> there</s>", "  two  blanks ", "\n\nx\t y   z", "\x00 q", "x" * 3000,
         "　x  y \x1c z", " end\n ", *[" ".join(DRAW.choices(WORDS, k=n)) for n in (1, 5, 40, 40, 4000)]]


def spelt_tokens(text: str) -> tuple[list, list] | None:
    """Ids and bytes of both tokenizers' tokens, each for the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_TOKENIZER}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_MODEL}")
    letters = alignment._byte_characters()
    left = [(k, bytes(letters[c] for c in a.id_to_token(k))) for k in a.encode(f" {text}", add_special_tokens=False).ids]
    right = [(k, bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
             for k in b.encode(text)]
    whole = [b"".join(t for _, t in side) for side in (left, right)]
    return (left, right) if whole == [f" {text}".encode()] * 2 else None


def walked(left: list, right: list) -> tuple[list, str]:
    """Overlapping pairs of ids, and the groups written out."""
    links, groups, sides, i, j = [], [], ([], []), 0, 0
    end_a, end_b = len(left[0][1]), len(right[0][1])
    new_a = new_b = True
    while i < len(left):
        links.append((left[i][0], right[j][0]))
        sides[0].extend([str(left[i][0])] * new_a)
        sides[1].extend([str(right[j][0])] * new_b)
        new_a, new_b = end_a <= end_b, end_b <= end_a
        if new_a and new_b:
            groups.append("|".join(map(",".join, sides)))
            sides = ([], [])
        if new_a:
            i += 1
            end_a += len(left[i][1]) if i < len(left) else 0
        if new_b:
            j += 1
            end_b += len(right[j][1]) if j < len(right) else 0
    return links, ";".join(groups)


def test_alignments_equal_a_walk_over_whole_texts(spark):
    rows = [(k, t, "clash", 0) for k, t in enumerate(TEXTS)] + [(None, "river a", "", 0), (3, "\n", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int").repartition(3)
    found = [(k, t and spelt_tokens(t)) for k, t, *_ in rows]
    found = [(k, tokens and (*map(len, tokens), *walked(*tokens))) for k, tokens in found]
    documents = Counter(pair for _, f in found if f for pair in set(f[2]))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    want = Counter((k, f[0], f[1], f[3].count(";") + 1, len(f[2]), sum(documents[p] == best[p[0]] for p in f[2]), sum(documents[p] for p in f[2]),
                    hashlib.sha256(f[3].encode()).hexdigest()) if f else (k, 0, 0, 0, 0, 0, 0, "") for k, f in found)
    assert sum(1 for _, f in found if f) > 12
    assert Counter(tuple(r)[:8] for r in alignment.alignment_report(docs).collect()) == want


def test_rare_pairs_are_counted_like_common_ones(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    every = sorted(map(tuple, alignment.alignment_report(docs).collect()))
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 5)
    assert sorted(map(tuple, alignment.alignment_report(docs).collect())) == every


@pytest.mark.parametrize("shape", [(0, 4, 3), (6, 9, 5), (40, 30, 20)])
def test_row_products_equal_dense_products(shape):
    rng = np.random.default_rng(sum(shape))
    dense = [rng.integers(0, 4, size) * (rng.random(size) < 0.3) for size in (shape[:2], shape[1:])]

    def sparse(m: np.ndarray) -> alignment.Csr:
        rows, columns = np.nonzero(m)
        return alignment.Csr(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns], m.shape[1])

    got = sparse(dense[0]) @ sparse(dense[1])
    full = np.zeros((shape[0], shape[2]), dtype=np.int64)
    full[np.repeat(np.arange(shape[0]), np.diff(got.start)), got.column] = got.value
    assert np.array_equal(full, dense[0] @ dense[1])


def test_no_documents(spark):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
