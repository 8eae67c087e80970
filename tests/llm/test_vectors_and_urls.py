"""Vector operators against brute force, and the url filter, on rows made up here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shiftlens.llm import near_vectors, neighbours, urls
from shiftlens.llm.components import components
from shiftlens.llm.vectors import matrix

DRAW = np.random.default_rng(11)
KIND = "vec_id long, embedding array<float>, score double"


@pytest.fixture(scope="module")
def table(spark):
    """Random vectors, a tight group, exact copies, and vectors that can't be compared."""
    rows = DRAW.standard_normal((600, 16))
    rows[100:160] = rows[100] + DRAW.standard_normal((60, 16)) * 0.05
    rows[200:260] = rows[200]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    data = [(k, r.tolist(), 1.0) for k, r in enumerate(rows.astype("f4"))] + [(600 + k, v, 1.0) for k, v in enumerate(odd)]
    return spark.createDataFrame(data, KIND), rows.astype("f4").astype("f8")


def test_vector_groups_equal_brute_force(table):
    frame, rows = table
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(frame).collect()}
    assert len(got) == 605
    assert [got[k].n_links for k in range(600)] == links.tolist()
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(600, 605))
    assert {got[k].component_id for k in range(200, 260)} == {200}


def test_lone_pairs_are_found_among_many_rows(spark):
    rows = DRAW.standard_normal((20_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rows[300:600] - (rows[300:600] * rows[:300]).sum(axis=1, keepdims=True) * rows[:300]
    rows[300:600] = 0.952 * rows[:300] + (1 - 0.952**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 64).cast(pa.list_(pa.float64()))
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": vectors}))
    got = near_vectors.near_duplicate_vectors(frame).where("n_links > 0").collect()
    assert {r.vec_id: r.component_id for r in got} == {k: k % 300 for k in range(600)}


def test_nearest_rows_reach_the_wanted_recall(table):
    frame, rows = table
    found: dict[int, list] = {}
    for r in neighbours.nearest_rows(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(rows[r.query_id] @ rows[r.vec_id], rel=1e-12)
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, ids in found.items():
        scores = rows @ rows[query]
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(600), -scores))[:20].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 20 * 30
    assert found[200][:20] == list(range(201, 221))  # equal scores go by id


def test_no_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None, 0.0)], KIND)
    assert neighbours.nearest_rows(frame, frame).count() == 0
    assert near_vectors.near_duplicate_vectors(frame).collect()[0].kept


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 160), 100)}


def test_rules_and_reputation(spark):
    # Made-up hosts: all labelled pages of bad.org are poor, those of good.org are fine.
    cases = {"HTTP://A.Com/x": "com/", "http://example.com/en/1": "example.com/en/", "http://www.example.com/en/1": "www.example.com/en/",
             "http://b.net/es/1?q": "net/es/", "http://example.community/": None, "http://com": None, None: None, "no scheme": None}
    pages = [(k, u) for k, u in enumerate(cases)] + [(100 + k, f"http://{h}.org/{1000 + k}") for k in range(200) for h in [("bad", "good")[k % 2]]]
    pages += [(900, "http://sub.bad.org/x"), (901, "http://new.org/")]
    labels = spark.createDataFrame([(1000 + k, k % 2) for k in range(200)], "doc_id long, quality int")
    got = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string"), labels).collect()}
    assert [got[k].rule for k in range(len(cases))] == list(cases.values())
    assert [got[k].verdict for k in range(4)] == ["allow", "block", "allow", "block"]
    assert (got[0].host, got[0].path, got[6].host, got[7].path) == ("a.com", "/x", "", "")
    assert (got[100].verdict, got[101].verdict, got[900].verdict) == ("block", "allow", "block")
    assert len(got) == len(pages)


def test_vectors_of_unequal_length_are_refused():
    assert matrix(pa.array([[1.0, 2.0], [3.0, 4.0]])).tolist() == [[1, 2], [3, 4]]
    with pytest.raises(ValueError, match="unequal length"):
        matrix(pa.array([[1.0, 2.0], [1.0, 2.0, 3.0, 4.0]]))
