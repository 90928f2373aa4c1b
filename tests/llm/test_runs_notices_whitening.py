"""Periodic runs, licence notices and whitening against plain statements of their results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import license_scan, periodic_runs, whitening

DOCS = "doc_id long, text string, runs string, n_words string"


def runs_by_comparison(words: list, least: int, periods: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch equal to itself one period before, for every period in turn."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, periods * q) and i - start > q:
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random, size: int) -> list[str]:
    words: list[str] = []
    while len(words) < size:
        base = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 12))]
        words += (base * rng.randint(1, 30))[: rng.randint(1, 120)]
    return words


def test_runs_equal_a_comparison_of_all_words(spark, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "é x " * 30, "b " * 30_000]
    texts += [" ".join(repetitive_words(rng, rng.choice([5, 40, 300]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    for block, points in ((periodic_runs.BLOCK, periodic_runs.GRID), (100, 50)):
        monkeypatch.setattr(periodic_runs, "BLOCK", block)
        monkeypatch.setattr(periodic_runs, "GRID", points)
        for r in periodic_runs.find_runs(docs.where("doc_id != 7") if block == 100 else docs).collect():
            words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
            runs = [(0, 30_000, 1)] if r.doc_id == 7 else runs_by_comparison(words, 24, 3)
            assert [tuple(x) for x in r.runs] == runs
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        periodic_runs.find_runs(docs, least=8)


def test_common_words_of_any_two_places():
    rng = random.Random(2)
    words = np.array([ord(w) for w in repetitive_words(rng, 500)] + [1])
    a, b = np.array([(i, j) for i in range(0, 500, 7) for j in range(500) if i != j]).T
    expected = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        expected.append(n)
    assert (periodic_runs.Extensions(words).common(a, b) == expected).all()


def test_licence_notices(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    words = notice.split()
    texts = [
        "Released Under the MIT-License. under the mit license under the mit license", "under the mit licence", None, "", "mit",
        " ".join(words), " ".join([*words[:9], "extra", *words[9:]]), " ".join(words[:9] + words[10:]), " ".join(words[:9]),
        "GNU General Public License, version 3.", "GNU General Public License, version", "x y " * 20_000 + "cc by nc", "Licensed under CC BY-NC 4.0.",
        "apaChe liCense version 2", "apache license versıon 2",
    ]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(0, texts[0], None, None)], DOCS)
    rows = license_scan.find_licenses(docs).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) == len(texts)
    assert [p.first_word for p in found[0].exact] == [1, 5, 9] and found[0].n_words == 13
    labels = {i: {p.label for p in r.spans} for i, r in found.items()}
    assert labels == {0: {"mit"}, 1: set(), 2: set(), 3: set(), 4: set(), 5: {"mit"}, 6: {"mit"}, 7: {"mit"}, 8: set(), 9: {"gpl-3"}, 10: set(), 11: {"cc-by-nc"}, 12: {"cc-by-nc"}, 13: {"apache-2"}, 14: set()}
    assert [found[i].n_words for i in (2, 3, 11)] == [0, 0, 40_003]
    assert found[5].best == 1 > found[7].best > 0.8 > found[8].best > 0 and [len(found[i].exact) for i in (5, 6, 7)] == [1, 0, 0]
    assert license_scan.find_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        license_scan.find_licenses(docs, {"mit license": "mit"})


@pytest.mark.parametrize("rank", [6, 2])
def test_rank_one_changes_keep_the_eigenvectors(rank):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, 6)) + 1e6
    points[50:60] = points[50]
    parts = []
    for block in (points[:1], points[1:90], points[90:]):
        spectrum = whitening.Spectrum.of(block[0])
        for v in block[1:]:
            spectrum.add(v)
        parts.append(spectrum)
    whole = parts[0].merge(parts[1]).merge(parts[2])
    centred = points - points.mean(axis=0)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(6), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, centred.T @ centred, atol=1e-6)


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN", 2)
    monkeypatch.setattr(whitening, "VECTORS", 20)
    rng = np.random.default_rng(4)
    points = np.floor(50 * rng.normal(size=(150, 8)) @ rng.normal(size=(8, 8))) + 1e6
    points[:, 7] = 5
    vectors = [v.tolist() for v in points] + [points[0].tolist()] * 60
    odd = [None, [], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id int, v array<double>, whitened string")
    model = whitening.fit(rows, "v", 5)
    values, directions = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ directions / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :5]
    found = whitening.whiten(rows, "v", model).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == list(range(210)) and found[0].whitened == found[-1].whitened
    assert np.allclose(np.abs([r.whitened for r in found[:150]]), np.abs(expected), atol=1e-9)
    assert model.n == 150 and (model.sums == points.sum(axis=0)).all() and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    assert len(whitening.fit(rows, "v", 20).values) == 7  # one entry never varies
    none = rows.limit(0)
    assert whitening.whiten(none, "v", whitening.fit(none, "v")).collect() == []
    same = rows.where(F.col("vec_id") >= 205)
    assert [r.whitened for r in whitening.whiten(same, "v", whitening.fit(same, "v")).collect()] == [[]] * 5
    with pytest.raises(Exception, match="differ in length"):
        whitening.fit(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>").coalesce(1), "v")
