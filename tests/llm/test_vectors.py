"""Vector operators against brute force, with odd vectors and many copies."""

import numpy as np

from refinery.llm.vector_duplicates import linked_vectors
from refinery.llm.vector_search import nearest_vectors


def _table(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16)).astype(np.float32)
    x[200:260] = x[:60] + 0.05 * rng.normal(size=(60, 16))
    x[300:340] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [])]
    return x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True), spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_links_equal_a_comparison_of_all_pairs(spark):
    x, df = _table(spark)
    near = x @ x.T >= 0.95
    root = np.arange(len(x))
    for _ in range(10):
        root = np.array([root[n].min() for n in near])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(df).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(root[i]), root[i] == i) for i in range(len(x))} | {i: (0, i, True) for i in range(900, 905)}
    assert linked_vectors(df.limit(0)).count() == 0


def test_search_of_all_cells_is_exact(spark):
    x, df = _table(spark)
    found = nearest_vectors(df, "key % 50 = 0", share=1.0).collect()
    for q in range(0, len(x), 50):
        score = np.round(x @ x[q], 9)
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == order
    assert len(found) == 5 * 8 and nearest_vectors(df.limit(0), "key % 50 = 0").count() == 0
