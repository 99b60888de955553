"""Near-duplicate documents and vectors, and graph components, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from tessera.llm.components import connected_components
from tessera.llm.embedding_dedup import near_duplicate_vectors
from tessera.llm.near_duplicates import common_shingles, join_codes, links_of_tiles, near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (200, 201), (7, 7)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    nodes = {n for link in links for n in link}
    assert found == components(nodes, links)


def test_tiles_compare_every_pair():
    draw = np.random.default_rng(3)
    for values in (40, 900, 100_000):  # most shingles shared, some, hardly any
        sets = [np.unique(draw.integers(0, values, n).astype(np.uint64)) for n in draw.integers(1, 120, 90)]
        sets = sorted(sets + [x[1:] for x in sets if len(x) > 1], key=len)
        a, b = sets[::2], sets[1::2]
        wanted = np.array([[len(np.intersect1d(x, y)) for y in b] for x in a])
        for cells in (50, 1_000_000):
            assert (common_shingles(a, b, cells) == wanted).all()
        linked = {(i, j) for i, x in enumerate(a) for j, y in enumerate(b)
                  if 100 * wanted[i, j] >= 75 * (len(x) + len(y) - wanted[i, j])}
        assert linked == {(i, j) for x, y in links_of_tiles(a, b) for i, j in zip(x.tolist(), y.tolist())}


def test_similar_sets_share_more_codes_than_may_be_left_out():
    draw = np.random.default_rng(8)
    for n in (1, 2, 4, 7, 30, 300, 3000):
        a = np.unique(draw.integers(0, 1 << 62, n).astype(np.uint64))
        b = np.union1d(a[draw.permutation(n)[n // 8:]], draw.integers(0, 1 << 62, n // 16).astype(np.uint64))
        assert 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
        (codes, spare), (others, other_spare) = join_codes(a), join_codes(b)
        assert len(codes) <= n / 4 + 17
        assert len(set(codes) & set(others)) > max(spare, other_spare)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, texts = [], []
    for n in (3, 5, 8, 30, 70, 200, 900):
        for _ in range(4):
            texts.append([draw.choice(vocabulary) for _ in range(n)])
    big = texts[18]
    for base in texts[:]:  # copies with more and more words changed, and one that only changes case
        for share in (0.01, 0.02, 0.03, 0.05):
            texts.append([w if draw.random() > share else "x" + w for w in base])
        texts.append([w.upper() for w in base])
    for _ in range(60):  # a group too large to compare all its pairs
        texts.append([w if draw.random() > 0.02 else "y" + w for w in big])
    rows = [(i * 3, " ".join(t), "made up") for i, t in enumerate(texts)]
    # odd rows: null, empty, blank, copies, white space that is no ASCII space, a repeated row
    rows += [(1001, None, "a"), (1002, "", "a"), (1003, " \n\t", "a"), (1004, "one", "a"), (1005, "ONE", None),
             (1006, "é b c", "a"), (1007, "É b c", "a"), (1004, "one", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    sets = {i: shingles(t) for i, t, _ in rows}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(ids, links)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in ids}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_vectors_equal_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random_numbers.normal(size=16) * 0.25).astype(np.float32) for i in range(300)]
    vectors += vectors[:20]
    rows = [(i, [float(x) for x in v], int(i % 2) if i % 17 else None) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1),
             (905, [1.0, 0.0], 1), (906, [2.0, 0.0], 1), (907, [float("inf")] + [1.0] * 15, 0)]
    usable = {i: (np.array(v, float), y) for i, v, y in rows
              if y is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(a, b) for a, (x, y) in usable.items() for b, (z, w) in usable.items()
             if a < b and y == w and len(x) == len(z) and x @ z / np.sqrt((x @ x) * (z @ z)) >= 0.93]
    degree = {i: sum(i in link for link in links) for i, *_ in rows}
    root = components([i for i, *_ in rows], links)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {tuple(r) for r in found} == {(i, degree[i], root[i], root[i] == i) for i, *_ in rows}
    assert len(found) == len(rows)


def test_vectors_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).collect() == []


def test_hot_passage_and_large_buckets_lose_no_link(spark, monkeypatch):
    """Made-up texts of one template: every code is frequent, links are few and lie far from any centre."""
    from tessera.llm import near_duplicates as join
    monkeypatch.setattr(join, "SMALL_BUCKET", 3)
    draw = random.Random(8)
    template = [f"t{i}" for i in range(60)]
    texts = [template[:at] + [f"{n}n{i}" for i in range(draw.randrange(12, 30))] + template[at:]
             for n in range(40) for at in [draw.randrange(60)]]
    texts += [t[:-2] + ["z"] for t in texts[:10]] + [[w + str(n % 7) for w in template] for n in range(20)]
    long = [f"l{i}" for i in range(500)]
    texts += [[w if draw.random() > 0.02 else f"c{n}" for w in long] for n in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_vectors_in_many_tiles(spark, monkeypatch):
    """Clustered vectors, one label with most of them: tiles meet only near each other, and no link is lost."""
    from tessera.llm import embedding_dedup as dedup
    monkeypatch.setattr(dedup, "TILE_ROWS", 16)
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(9, 12))
    vectors = np.array([centres[i % 9] + draw.normal(size=12) * 0.3 for i in range(400)])
    labels = (draw.random(400) < 0.2).astype(int)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    with monkeypatch.context() as small:
        small.setattr(dedup, "BLOCK_ROWS", 7)
        assert (dedup.links_by_blocks(vectors[:150], vectors[150:], dedup.principal_axes(unit), 0.93)
                == (unit[:150] @ unit[150:].T >= 0.93)).all()
    np.fill_diagonal(linked, False)
    root = components(range(400), list(zip(*np.nonzero(linked))))
    rows = [(i, v.tolist(), int(y)) for i, (v, y) in enumerate(zip(vectors, labels))]
    for partitions in (1, 30):
        found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
                                       .repartition(partitions)).collect()
        assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, linked[i].sum(), root[i]) for i in range(400)}
