"""The audit of filters against filters that are really applied in every order, on texts made up here."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest

from shiftlens.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, lang string, part string, failed string"


@pytest.fixture(scope="module")
def tables(spark):
    kinds = ["", None, "short", "Ünder score  SHOUTING\tLOUD", "same words " * 150, " ".join(map(str, range(300))), "costs $5 & more " * 90,
             " \n ", " ".join(f"w{k}|" for k in range(201)), "x" * 100_000]
    rows = [(k, kinds[k * k % len(kinds)], ["en", "de", None, ""][k % 4], "clash", "clash") for k in range(160)]
    rows += [rows[7], rows[7], (7, "another text", "en", "", ""), (None, "short", "en", "", ""), (500, "short", "xx", "", "")]
    labels = [(k, [0, 1, None][k % 3], k % 2) for k in range(0, 160, 2)] + [(4, 1, 1), (None, 1, 1)]
    return spark.createDataFrame(rows, KIND).repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_audit_equals_filters_applied_in_every_order(tables):
    docs, labels = tables
    rows = [(r.doc_id, r.text or "", r.lang or "") for r in docs.collect()]
    marks = {r.doc_id: [False, False] for r in labels.collect()}
    for r in labels.where("doc_id is not null").collect():
        marks[r.doc_id] = [marks[r.doc_id][0] or r.quality == 1, marks[r.doc_id][1] or r.toxic == 1]
    marks[None] = [False, False]
    first = {t: min(i for i, u, _ in rows if u == t and i is not None) for _, t, _ in rows}
    parts = defaultdict(list)
    for i, text, part in rows:
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        parts[part].append((fails, *marks.get(i, (False, False))))
    want, shapley = {}, defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for k, f in enumerate(order, 1):
                removed, left = [m for m in left if m[0][f]], [m for m in left if not m[0][f]]
                failing = [m for m in members if m[0][f]]
                want[part, "".join(order), k] = (len(left), len(removed), len(failing) - len(removed), sum(sum(m[0].values()) == 1 for m in failing),
                                                 sum(m[1] for m in removed), sum(m[2] for m in removed))
                shapley[part, f] += len(removed)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_report(docs, labels).collect()}
    assert got == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_no_documents(spark, tables):
    assert filter_audit.filter_report(spark.createDataFrame([], KIND), tables[1]).count() == 0
