"""The block matrix join against cosines of all pairs."""

import numpy as np

from catalog_sync.llm import vector_search
from catalog_sync.llm.vector_search import nearest_vectors


def test_nearest_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)  # so that the small table has several blocks
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(150, 12)) * rng.choice([1e-3, 1, 50], size=(150, 1))
    vectors[20:32] = vectors[20]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(500, None, None), (501, [0.0] * 12, None), (502, [None] + [1.0] * 11, None), (503, [float("nan")] * 12, None), (None, [1.0] * 12, None), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = nearest_vectors(df.where("vec_id % 10 = 0"), df, k=3).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(got) == 15 * 3
    for query in range(0, 150, 10):
        cosines = unit @ unit[query]
        cosines[query] = -2
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        wanted = np.lexsort((np.arange(150), -cosines.round(12)))[:3]
        assert [r.vec_id for r in found] == wanted.tolist()
        assert np.allclose([r.score for r in found], cosines[wanted], atol=1e-12)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in nearest_vectors(two.where("vec_id = 0"), two).collect()] == [(0, 1, 1)]
    assert nearest_vectors(two.where("vec_id > 5"), two.where("vec_id > 5")).collect() == []
