"""SimHash groups, embedding links, neighbours and components against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetday.llm.components import connected_components
from fleetday.llm.cover_tree import near_duplicate_vectors
from fleetday.llm.posting_lists import nearest_neighbours
from fleetday.llm.simhash import close_pairs, one_per_group, simhash_groups


def components(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a, b in pairs):
            break
    return root


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)], [(7, 3), (3, 7), (5, 5), (9, 8), (8, 3), (None, 2)], []])
def test_components_match_brute_force(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()
    real = [(a, b) for a, b in edges if a is not None and a != b]
    root = components(60, real)
    assert sorted(map(tuple, found)) == sorted((x, root[x]) for x in {x for e in real for x in e})


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    long_text = " ".join(f"w{i % 977}" for i in range(70_000))
    texts = ["A b c d e f g", "a B c d e f g", None, "", " \n", "one", "two words", long_text, long_text + " end", "ä ö ü ß"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    prints = [simhash(t) for _, t in rows]
    root = components(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None) for r in set(root)}
    want = [(rows[i][0], f"{prints[i]:016x}", least[root[i]]) for i in range(len(rows))]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:3] for r in simhash_groups(docs).collect()), key=key) == sorted(want, key=key)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())


def test_close_fingerprints_are_linked_across_shards_and_cells(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63, 300)
    near = [int(b) ^ int(np.int64(1) << np.int64(i)) ^ int(np.int64(1) << np.int64(j)) for b, i, j in
            zip(base, rng.integers(0, 63, 300), rng.integers(0, 63, 300))]
    crowd = [int(base[0]) ^ i for i in range(1, 120)]
    values = np.unique(np.array([*base, *near, *crowd], dtype=np.int64))
    pairs = [(i, j) for i in range(len(values)) for j in np.flatnonzero(
        np.bitwise_count(values.view(np.uint64) ^ values.view(np.uint64)[i]) <= 3) if i < j]
    root = components(len(values), pairs)
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = connected_components(close_pairs(prints, 3, shard_size=16), "a", "b").collect()
    group = {r["node"]: r["component"] for r in found}
    together = lambda names: {frozenset(np.flatnonzero(np.array(names) == n)) for n in set(names)}
    assert together(root) == together([group.get(int(v), int(v)) for v in values])


def vectors(rng, n):
    base = rng.normal(size=(n, 8))
    rows = [(i, [float(x) for x in np.float32(v)], int(i % 2)) for i, v in enumerate(base)]
    near = [(n + i, [float(x) for x in np.float32(base[i % 5] + rng.normal(size=8) * 0.1)], int(i % 5 % 2)) for i in range(n)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    return rows + near + [(2 * n + i, v, 1) for i, v in enumerate(odd)] + [(3 * n, rows[0][1], None), rows[0], (3 * n + 1, rows[0][1], 0)]


@pytest.mark.parametrize("shard_size", [4096, 12])
def test_embedding_links_match_brute_force(spark, shard_size):
    rows = vectors(np.random.default_rng(5), 60)
    usable = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2]
             and usable(rows[i][1]) and usable(rows[j][1]) and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.98]
    root, links = components(len(rows), pairs), np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    want = sorted((rows[i][0], links[i], least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, near_duplicate_vectors(df, 0.98, shard_size).collect())) == want


def test_neighbours_reach_recall_and_order(spark):
    rng = np.random.default_rng(9)
    data = rng.normal(size=(3000, 16)).astype(np.float32)
    data[100:160] = data[100]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    odd = spark.createDataFrame([(5000, None), (5020, [0.0] * 16), (None, [1.0] * 16)], df.schema)
    found = nearest_neighbours(df.unionByName(odd), F.col("vec_id") % 20 == 0, k=20).toPandas()
    exact, hits = data.astype(np.float64), 0
    for query, rows in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 21)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        hits += len(set(best) & set(rows.vec_id))
    assert found.query_id.nunique() == 150 and hits / 3000 >= 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    embeddings = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert simhash_groups(docs).isEmpty() and one_per_group(docs).isEmpty()
    assert near_duplicate_vectors(embeddings, 0.98).isEmpty()
    assert nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, k=20).isEmpty()


def test_neighbours_of_repeated_rows_and_of_vectors_of_two_lengths(spark):
    random = np.random.default_rng(5)
    rows = [(n, random.normal(size=4 if n < 60 else 6).tolist()) for n in range(120)]
    copies = rows + [rows[7]] * 40 + [rows[70]] * 40
    found = nearest_neighbours(spark.createDataFrame(copies, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=20)
    expected = []
    for query, vector in rows[::20]:
        scores = sorted((-float(np.dot(vector, other)), n) for n, other in rows if n != query and len(other) == len(vector))
        expected += [(query, rank, n) for rank, (_, n) in enumerate(scores[:20], 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()) == expected
