"""Clusters equal those of a plain version that handles one vector after the other.  All vectors are made up for the test."""

import hashlib
import math
import random

import pytest

from relform.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, pack string"


def plain_clusters(vectors, clusters=40, rounds=5):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centers = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centers)) for _, v in kept]

    for _ in range(rounds):
        won = assign()
        for k in range(len(centers)):
            own = [v for (_, v), (_, cluster) in zip(kept, won, strict=True) if cluster == k]
            if own:
                centers[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    won = assign()
    spread = [sum(d for d, cluster in won if cluster == k) for k in range(len(centers))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, k, d, spread[k], sum(spread), digest[k]) for (i, _), (d, k) in zip(kept, won, strict=True))


def made_up_vectors(n):
    rng = random.Random(n)
    near = [[rng.choice([-0.75, 0.125, 2.5]) for _ in range(64)] for _ in range(6)]
    vectors = [(i, [x + rng.choice([-1, 0, 1]) / 8 for x in rng.choice(near)]) for i in range(n)]
    vectors += [(n + i, near[0]) for i in range(60)]  # many equal vectors, so that some centroids win none
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63, [-math.inf] * 64]
    return vectors + [(2 * n + i, v) for i, v in enumerate(odd, 100)]


@pytest.mark.parametrize(("n", "pack"), [(300, 50), (0, 1024)])
def test_equals_a_plain_version(spark, tmp_path, monkeypatch, n, pack):
    monkeypatch.setattr(centroids, "PACK", pack)
    vectors = made_up_vectors(n)
    spark.createDataFrame([(*v, 7, "x") for v in vectors], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, centroids.embedding_clusters(spark, str(tmp_path)).collect())) == plain_clusters(vectors)


def test_shards_repeated_ids_and_large_components(spark):
    rows = [(1, [0, 5_000_000, 3]), (1, [0, 5_000_000, 3]), (None, [-9, 0, 0]), (2, [-8, 1, 1])]
    vectors = spark.createDataFrame(rows, "id bigint, components array<bigint>")
    first = vectors.where("id is null").unionAll(vectors.where("id = 1").limit(1))
    for shards in (1, 2, 9):
        found, centers = centroids.lloyd(vectors, first, rounds=2, shards=shards)
        assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, 0), (1, 1, 0), (2, 0, 3), (None, 0, 0)]
        assert centers.tolist() == [[-9, 0, 0], [0, 5_000_000, 3]]
    with pytest.raises(Exception, match="too large"):
        centroids.lloyd(spark.createDataFrame([(1, [1 << 40])], vectors.schema), first.limit(1))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert centroids.embedding_clusters(spark, str(tmp_path)).count() == 0
