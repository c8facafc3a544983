"""Whitened embeddings against a plain numpy version."""

import numpy as np
import pytest

from chillgrid.llm import whitening
from tests import support


def plain(rows):
    """Per id: n, deviation, the whitened components up to sign, and their shares of the variance."""
    usable = [(i, np.array(v, float)) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    size = max(len(v) for _, v in usable)
    steps = [np.floor(256 * np.pad(v, (0, size - len(v)))).astype(np.int64) for _, v in usable]
    fit = np.unique(np.array(steps), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    spread = values > values.sum() * 1e-12
    result = {}
    for (i, _), x in zip(usable, steps, strict=True):
        white = [(x - total / n) @ axes[:, k] / np.sqrt(values[k]) if spread[k] else None for k in range(min(4, size))]
        result.setdefault(i, (n, int(((n * x - total) ** 2).sum()), white, values / values.sum() if values.sum() else values))
    return result, len(usable) * min(4, size)


def check(df):
    rows = [tuple(r) for r in df.select("vec_id", "embedding").collect()]
    found, (want, count) = whitening.whiten(df).collect(), plain(rows)
    assert len(found) == count
    sign = {}
    for r in found:
        n, deviation, white, share = want[r["vec_id"]]
        k = r["component"] - 1
        assert (r["n"], int(r["deviation"])) == (n, deviation)
        if white[k] is None:
            assert r["whitened"] is None
            continue
        if abs(white[k]) > 0.01:
            sign.setdefault(k, np.sign(white[k] * r["whitened"]))
        assert abs(r["whitened"]) == pytest.approx(abs(white[k]), abs=1e-8)
        assert abs(white[k]) <= 0.01 or np.sign(white[k] * r["whitened"]) == sign[k]
        assert r["explained"] == pytest.approx(share[k], abs=1e-9)
        assert r["identity_error"] < 1e-9


def test_whole_table(spark):
    for folder in ("sf0.01", "odd"):
        check(spark.read.parquet(f"{support.data_root()}/{folder}/embeddings.parquet").repartition(5))


def test_odd_vectors(spark):
    """Nulls, endless numbers, short and repeated vectors, one hot vector, and columns with clashing names."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0.3, 0.2, 6).tolist()) for i in range(40)] + [(100 + i, [0.5] * 6) for i in range(60)]
    rows += [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [0.25, -0.5]), (3, rows[3][1]), (205, [])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, index int, x string")
    check(df.repartition(7))


def test_vectors_without_spread(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<double>")
    found = whitening.whiten(same).collect()
    assert len(found) == 4 and {(r["whitened"], r["deviation"], r["identity_error"]) for r in found} == {(None, 0, 0.0)}
    assert whitening.whiten(same.limit(0)).collect() == []
    assert whitening.whiten(same.where("vec_id > 5")).columns == whitening.whiten(same).columns


def test_many_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    check(spark.read.parquet(f"{support.data_root()}/sf0.01/embeddings.parquet").repartition(3))
