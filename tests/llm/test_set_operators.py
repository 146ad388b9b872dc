"""Near-duplicates, mixing, fingerprints and archives against plain versions over small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lectern.llm import fingerprints, near_duplicates, source_mix, vector_duplicates, warc
from lectern.llm.components import components

DOCS = "doc_id long, text string, source string, class_id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with exact and edited copies, nulls, an empty text and repeated rows."""
    pick, rows = random.Random(5), []
    for i in range(120):
        words = [f"w{pick.randint(0, 5000)}" for _ in range(80)]
        for copy in range(4 if i % 6 == 0 else 1):
            edited = list(words)
            if copy > 1:
                edited[pick.randrange(80)] = "edited"
            rows.append((len(rows), " ".join(edited), ["a", "b", None, "é"][i % 4], "x"))
    rows += [(900, None, "a", "x"), (901, "", "a", "x"), (902, "two words", "b", "x"), rows[3], rows[3], (None, "no id here", "b", "x")]
    return spark.createDataFrame(rows, DOCS).cache()


def roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    """Smallest member of each node's component, by plain union."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_components(spark):
    pick = random.Random(2)
    links = [(pick.randrange(200), pick.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(200, 240)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots(241, links)
    assert all(want[node] == component for node, component in found.items())
    assert set(found) >= {x for a, b in links if a != b for x in (a, b)}


def test_near_duplicates_equal_comparing_all_pairs(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.where("doc_id is not null").collect()]
    sets = [set(near_duplicates.shingles((t or "").lower().split()).tolist()) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    want = Counter((rows[i][0], min(rows[j][0] for j in range(len(rows)) if root[j] == root[i]))
                   for root in [roots(len(rows), links)] for i in range(len(rows)))
    found = near_duplicates.near_duplicate_texts(docs).where("doc_id is not null").collect()
    assert Counter((r["doc_id"], r["class_id"]) for r in found) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len({root for _, root in want})


def test_copies_that_differ_in_a_repeated_line(spark):
    """Made-up pairs: 120 shingles in common and 14 of each text's own, most of them 400 times."""
    pick, rows = random.Random(8), []
    for i in range(40):
        shared = [f"w{pick.randrange(10 ** 6)}" for _ in range(124)]
        rows += [(2 * i + copy, " ".join(shared + [f"own{i}-{copy}-{k}" for k in range(10)] * 400)) for copy in (0, 1)]
    found = near_duplicates.near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["class_id"]) for r in found} == {(i, i - i % 2) for i in range(80)}


def test_blocks_of_a_large_cluster(docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicate_texts(docs).select("doc_id", "class_id").collect(), key=str)
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(near_duplicates.near_duplicate_texts(docs).select("doc_id", "class_id").collect(), key=str) == whole


def test_mix_comes_near_its_targets(docs):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= max(r["size"] for r in rows)
    taken = Counter(r["doc_id"] for r in source_mix.take_mix(docs).collect())
    want = Counter()
    for r in rows:
        want[r["doc_id"]] += r["copies"]
    assert taken == +want


def test_mix_takes_rows_whatever_their_columns_are_called(docs):
    clashing = docs.withColumns({name: docs["class_id"] for name in ("whole", "reached", "of", "mark", "by", "row", "copies", "left")})
    taken = source_mix.take_mix(clashing)
    assert taken.columns == clashing.columns
    assert sorted(map(str, taken.select(docs.columns).collect())) == sorted(map(str, source_mix.take_mix(docs).collect()))


def test_fingerprints(docs):
    rows = fingerprints.edited_fingerprints(docs).collect()
    ordered = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = Counter()
    for i, (doc_id, text) in enumerate(ordered):
        half, after = len(text) // 2, ordered[(i + 1) % len(ordered)][1]
        want[doc_id, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in rows) == want
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)


def test_merged_fingerprints_equal_that_of_the_whole(spark):
    from pyspark.sql import functions as F
    parts = spark.range(500).select((F.col("id") % 3).alias("part"), F.xxhash64("id").alias("hash"))
    sketches = parts.groupBy("part").agg(F.slice(F.sort_array(F.collect_set("hash")), 1, 64).alias("sketch")).withColumn("all", F.lit(1))
    whole = sorted(r["hash"] for r in parts.collect())[:64]
    merged = fingerprints.merge_groups(sketches, "all", "sketch")
    assert merged.first()["sketch"] == whole
    assert merged.select(fingerprints.distinct_shingles(F.col("sketch"))).first()[0] == pytest.approx(500, rel=0.5)


def test_archives_give_the_pages_back(spark, tmp_path):
    html = ["<p>" + "same " * 40, None, "", "short", "<p>é漢🎉\r\n\r\n" + "x" * 300]
    rows = [(i, f"http://example.com/{i} é" if i % 3 else None, html[i % 5]) for i in range(60)] + [(None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    manifest = warc.write_archives(pages, folder, shard_bytes=2000, roll_bytes=2000)
    assert manifest.count() > 3
    found = warc.read_archives(manifest, folder).collect()
    first = {}
    for page_id, _, text in rows:
        if len((text or "").encode()) >= 100:
            first.setdefault(text, page_id)
    want = Counter((i, hashlib.sha256((t or "").encode()).hexdigest(), first[t] if first.get(t, i) != i else None) for i, _, t in rows)
    assert Counter((r["page_id"], r["payload_digest"], r["refers_to"]) for r in found) == want
    assert all((r["payload"] is None) == (r["record_type"] == "revisit") for r in found)
    again = warc.write_archives(pages, str(tmp_path / "again"), shard_bytes=2000, roll_bytes=2000)
    assert sorted(again.collect()) == sorted(manifest.collect())
    for name in [r["file"] for r in manifest.collect()]:
        assert (tmp_path / "archives" / name).read_bytes() == (tmp_path / "again" / name).read_bytes()


def test_shards_hold_equal_bytes_and_whole_ids(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(-400, 400), pick.choice([0, 10, 90, 700])) for _ in range(1500)]
    starts = warc.shard_starts(spark.createDataFrame(rows, "at long, bytes long"), 5000).tolist()
    want, reached, size = [], 0, Counter()
    for at, n in rows:
        size[at] += n
    for at in sorted(size):
        if not want or reached // 5000 > shard:
            want.append(at)
            shard = reached // 5000
        reached += size[at]
    assert starts == want


def test_comparisons_grow_with_the_number_of_vectors(monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SERVED", 6_000)
    pick = np.random.default_rng(3)
    compared, found = [], []
    for n in (6_000, 60_000):
        pivots, nearest = vector_duplicates.index_size(n)
        points = vector_duplicates.unit(pick.normal(size=(n, 32)))
        twins = vector_duplicates.unit(points[:500] + 0.04 * pick.normal(size=(500, 32)))
        near = [np.sort(np.argsort(-(rows @ points[-pivots:].T), axis=1)[:, :nearest]) for rows in (points, twins)]
        low, high = np.triu_indices(nearest, 1)
        _, sizes = np.unique(near[0][:, low] * pivots + near[0][:, high], return_counts=True)
        compared.append((sizes * (sizes - 1) // 2).sum())
        found.append(np.mean([len(np.intersect1d(a, b)) > 1 for a, b in zip(near[0], near[1])]))
    assert compared[1] < 20 * compared[0]
    assert min(found) > 0.9


def test_vectors_equal_comparing_all_pairs(spark, monkeypatch):
    pick = np.random.default_rng(4)
    points = [pick.normal(size=16) for _ in range(150)]
    points += [points[i % 10] + 0.05 * pick.normal(size=16) for i in range(120)] + [points[0], points[0] * 3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0])]
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 20)
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    got = np.array([found[i]["n_links"] for i in range(len(points))])
    assert (got <= near.sum(1)).all() and got.sum() >= 0.9 * near.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))


def test_empty_tables(spark, docs, tmp_path):
    assert near_duplicates.near_duplicate_texts(docs.limit(0)).count() == 0
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert fingerprints.edited_fingerprints(docs.limit(0)).count() == 0
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(none, str(tmp_path / "none")).count() == 0
