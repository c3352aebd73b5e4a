"""Near-duplicate embeddings against the cosines of all pairs."""

import numpy as np
import pytest

from ridgeline.llm import embeddings


def expected(rows, cosine):
    units = []
    for _, vector, label in rows:
        usable = label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)
        vector = np.array(vector) / max(map(abs, vector)) if usable else None
        units.append(vector / np.linalg.norm(vector) if usable else None)
    linked = [[j for j in range(len(rows)) if i != j and units[i] is not None and units[j] is not None
               and rows[i][2] == rows[j][2] and units[i] @ units[j] >= cosine] for i in range(len(rows))]
    least = [r[0] for r in rows]
    while True:
        new = [min([least[i], *(least[j] for j in linked[i])]) for i in range(len(rows))]
        if new == least:
            return sorted((r[0], len(links), c, r[0] == c) for r, links, c in zip(rows, linked, least, strict=True))
        least = new


@pytest.mark.parametrize("block", [embeddings.BLOCK_NUMBERS, 1000])
def test_links_equal_those_of_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_NUMBERS", block)
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 20))
    vectors = np.concatenate([random.normal(size=(500, 20)), centres[random.integers(0, 40, 700)] + random.normal(size=(700, 20)) * 0.25,
                              centres[0] + random.normal(size=(300, 20)) * 0.05])
    rows = [(int(i), v.tolist(), int(l)) for i, v, l in zip(random.permutation(1500), vectors, random.integers(0, 2, 1500), strict=True)]
    rows += [(2000 + i, rows[-1][1], rows[-1][2]) for i in range(50)]  # equal vectors
    rows += [(2100, None, 1), (2101, [0.0] * 20, 1), (2102, [], 1), (2103, [float("nan")] + [1.0] * 19, 1), (2104, [None] + [1.0] * 19, 1),
             (2105, [float("inf")] + [1.0] * 19, 1), (2106, rows[0][1], None), (2107, (np.array(rows[0][1]) * 1e200).tolist(), rows[0][2])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as links", "3 as value")
    exact = sorted(map(tuple, embeddings.near_duplicate_vectors(table, reach=1.0).collect()))
    assert exact == expected(rows, 0.93)
    usual = sorted(map(tuple, embeddings.near_duplicate_vectors(table).collect()))
    assert all(a[1] <= b[1] for a, b in zip(usual, exact, strict=True))
    assert sum(r[1] for r in usual) >= 0.9 * sum(r[1] for r in exact)


def test_nothing_to_compare(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, [0.0], None)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, embeddings.near_duplicate_vectors(rows).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embeddings.near_duplicate_vectors(rows.where("false")).count() == 0
