import numpy as np

from conftest import tables
from riskflow.llm.vector_dedup import near_duplicate_embeddings, near_duplicates


def plain(rows, similarity=0.93):
    """All pairs: vec_id -> (links, component) by position, for rows (vec_id, embedding, label)."""
    def unit(v):
        if v is None or not len(v) or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.float32(v).astype(float)
        v = v / abs(v).max()
        return v / np.linalg.norm(v)
    units = [unit(v) if i is not None and label is not None else None for i, v, label in rows]
    n = len(rows)
    linked = [[j for j in range(n) if j != i and units[i] is not None and units[j] is not None
               and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= similarity]
              for i in range(n)]
    component = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in linked[i]:
                if component[j] < component[i]:
                    component[i] = component[j]
                    changed = True
    return sorted(((r[0], len(l), c, r[0] is None or r[0] == c) for r, l, c in zip(rows, linked, component)), key=repr)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for label in (1, 2, None):
        for spread in (0.05, 0.25, 0.33, 0.4):  # clusters from tight to barely linked
            centre = rng.normal(size=16)
            centre /= np.linalg.norm(centre)
            rows += [(centre + spread * rng.normal(size=16) / 4, label) for _ in range(30)]
        rows += [(rng.normal(size=16), label) for _ in range(100)]
    rows = [(v.tolist(), label) for v, label in rows]
    rows += [(rows[0][0], 1)] * 40 + [(None, 1), ([], 1), ([0.0] * 16, 1), ([None] + [1.0] * 15, 1), ([float("nan")] * 16, 1),
             ([float("inf")] * 16, 1), ([1.0, 0.0], 1), ([1e30, 0.0], 1), ([1e-30, 0.0], 1)]
    rows = [(int(i), v, label) for i, (v, label) in zip(rng.permutation(len(rows)), rows)]
    rows += [rows[3], (None, rows[3][1], 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = sorted((tuple(r) for r in near_duplicates(df).collect()), key=repr)
    assert got == plain(rows)
    assert near_duplicates(df.limit(0)).count() == 0


def test_pairs_in_a_crowded_region_are_found(spark):
    rng = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    centre = unit(rng.normal(size=64))
    aside = lambda n: unit((v := rng.normal(size=(n, 64))) - np.outer(v @ centre, centre))
    crowd = 0.8 ** 0.5 * centre + 0.2 ** 0.5 * aside(7000)  # cosines around 0.8: no links
    partner = unit(crowd[:300] + 0.35 * unit(rng.normal(size=(300, 64))))  # cosines around 0.944
    family = unit(unit(rng.normal(size=64)) + 0.01 * rng.normal(size=(2500, 64)))  # all linked
    vectors = np.concatenate([crowd, partner, family, rng.normal(size=(10_000, 64))]).astype(np.float32)
    exact = unit(vectors.astype(float))
    links = np.concatenate([(exact[i:i + 1000] @ exact.T >= 0.93).sum(1) - 1 for i in range(0, len(exact), 1000)])
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in near_duplicates(df).collect()}
    planted = [i for i in range(7000, 7300) if links[i]]
    assert len(planted) > 200
    assert sum(got[i] == links[i] for i in planted) >= 0.98 * len(planted)
    assert all(got[i] == links[i] for i in range(7300, 9800))


def test_every_vector_has_a_row(spark):
    for sf in ("0.001", "odd"):
        assert near_duplicate_embeddings(spark, tables(sf)).count() == \
            spark.read.parquet(tables(sf) + "/embeddings.parquet").count()
