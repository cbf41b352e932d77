"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from loanlake.llm import embeddings, graph, simhash


def groups(ids: list[int], alike: np.ndarray) -> dict[int, int]:
    label = np.array(ids)
    for _ in ids:
        label = np.array([label[row].min() for row in alike | np.eye(len(ids), dtype=bool)])
    return dict(zip(ids, label.tolist()))


def test_documents_link_within_three_bits(spark, docs):
    rng = np.random.default_rng(3)
    base = [f"w{x}" for x in rng.integers(0, 99, 400)]
    copies = [(100 + i, " ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]])) for i in range(30)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    rows = table.collect()
    prints = np.array([simhash.fingerprint(r["text"] and r["text"].encode()) for r in rows], np.uint64)
    want = groups([r["doc_id"] for r in rows], np.bitwise_count(prints[:, None] ^ prints) <= 3)
    got = simhash.near_duplicates(spark, table).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {int(r["fingerprint"], 16) for r in got} == set(prints.tolist())
    assert simhash.near_duplicates(spark, table.limit(0)).count() == 0


def test_index_finds_all_near_codes_of_a_cell():
    rng = np.random.default_rng(5)
    cell = np.sort(rng.integers(0, 5, 700))
    codes = np.uint64(1) << rng.integers(0, 64, (700, 3)).astype(np.uint64)
    codes = codes[:, 0] | codes[:, 1] | codes[:, 2]
    found = {(i, j) for a, b in simhash.near_pairs(cell, codes, 3) for i, j in zip(a.tolist(), b.tolist())}
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (cell[:, None] == cell)
    assert found == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


@pytest.mark.parametrize("most", [3, 1000])
def test_crowded_cells_keep_every_pair_together(spark, most):
    rows = spark.range(20).selectExpr("id % 2 as cell", "id")
    together = {}
    for r in graph.spread(spark, rows, "cell", "id", most).collect():
        together.setdefault((r["cell"], r["low"], r["high"]), set()).add(r["id"])
    for a in range(20):
        for b in range(a % 2, 20, 2):
            assert any({a, b} <= members for members in together.values())


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 900L, 900L union all select null, 5L"))
    got = {r["node"]: r["component"] for r in graph.components(spark, links).collect()}
    assert got == {n: 0 for n in range(1, 200)}


def test_comparisons_grow_slower_than_the_square():
    # Made-up vectors in a few wide directions, as embeddings of texts have them.
    rng = np.random.default_rng(4)
    widths = 0.8 ** np.arange(32)

    def comparisons(n):
        x = rng.normal(size=(n, 32)) * widths + 0.3 * widths
        units = x / np.linalg.norm(x, axis=1, keepdims=True)
        depth = embeddings.splits(n, 100)
        _, cell, home = embeddings.cells(units, 0.1, depth, embeddings.fit_axes(units[:500], depth))
        here = np.unique(cell, return_inverse=True)[1]
        return (np.bincount(here) * np.bincount(here, home)).sum() / n

    few, many = comparisons(1000), comparisons(16_000)
    assert many < 8 * few and many < 0.5 * 16_000


@pytest.mark.parametrize("home_rows", [2, 16_384])
def test_vectors_link_by_cosine(spark, monkeypatch, home_rows):
    monkeypatch.setattr(embeddings.splits, "__defaults__", (home_rows,))
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, 12))
    vectors = [(c + rng.normal(scale=0.12, size=12)).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[0], vectors[0], [0.0] * 12, None, [], [float("nan")] * 12, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    got = embeddings.near_duplicates(spark, spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    n = len(vectors)
    alike = np.zeros((n, n), bool)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors):
            if i != j and a and b and len(a) == len(b) and None not in a + b:
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                size = np.linalg.norm(x) * np.linalg.norm(y)
                alike[i, j] = np.isfinite(size) and size > 0 and x @ y / size >= 0.95
    assert {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate(alike.sum(1).tolist()))
    want = groups(list(range(n)), alike)
    assert {r["vec_id"]: r["component_id"] for r in got} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
