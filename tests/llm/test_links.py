"""Near-duplicate joins against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm.components import connected_components
from cadence.llm.jaccard_join import _block_keys, column_blocks, jaccard_components, keep_one_of_each, size_classes
from cadence.llm.vector_join import Blocks, _place, directions, vector_links

TEXT = "doc_id long, text string, component_id string"


def smallest_reached(ids, linked):
    """The smallest id that links reach from each id, by repeated passes."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text, n):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    """Random word rows with chains of edits, copies, short, blank and null texts, made up for the test."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    rows = [None, "", " \n\t ", "one", "One", "one two", "a b c", "A B  C", "a b c d"]
    for length in (12, 25, 60, 200, 700):
        base = [rng.choice(words) for _ in range(length)]
        for _ in range(12):
            rows.append(" ".join(base))
            base = list(base)
            for _ in range(rng.choice([0, 1, 1, length // 60 + 1])):
                base[rng.randrange(length)] = rng.choice(words)
            if rng.random() < 0.3:
                base.append(rng.choice(words))
    rows += [rows[20].upper(), rows[30] + "\n", "x " * 500, "x " * 900]
    return list(enumerate(rows, start=5))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, texts, n, percent):
    found = jaccard_components(spark.createDataFrame([(i, t, "other") for i, t in texts], TEXT), n, percent)
    sets = {i: shingles(t, n) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = smallest_reached(sets, linked)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == \
        {i: (len(sets[i]), groups[i]) for i in sets}


def test_one_row_of_each_group_stays_with_its_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts], TEXT)
    kept = keep_one_of_each(docs)
    groups = jaccard_components(docs, 5, 80).collect()
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in groups if r["doc_id"] == r["component_id"])


def test_no_documents_give_no_rows(spark):
    assert jaccard_components(spark.createDataFrame([], TEXT)).count() == 0


def test_blocks_outnumber_what_a_linked_pair_may_differ_in():
    for percent in (80, 90):
        bounds = size_classes(percent, 5000)
        for small in range(1, 400):
            for large in range(small, small * 100 // percent + 1):
                kind = np.searchsorted(bounds, large, side="right") - 1
                own = np.searchsorted(bounds, small, side="right") - 1
                assert own == kind or own == kind - 1 and small * 100 // percent >= bounds[kind]
                shared = -(-percent * (small + large) // (100 + percent))
                assert small + large - 2 * shared < column_blocks(int(bounds[kind + 1]) - 1, percent)


def test_chains_stars_and_rings_are_connected(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(3, k) for k in range(200, 260)] + [(900, 901), (901, 902), (902, 900)]
    links += [(160, 12), (5, 5), (None, 4), (901, 900)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r["id"]: r["component_id"] for r in found.collect()} == smallest_reached({i for pair in real for i in pair}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16)) * np.linspace(3, 0.3, 16)
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(size=(320, 16)) * rng.uniform(0.05, 0.9, size=(320, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)] + [(2000, rows[0][1]), (2001, [1e-30 * x for x in rows[1][1]])]
    found = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    exact = {i: np.array(v, np.float32).astype(float) for i, v in rows
             if v and None not in v and np.isfinite(v).all() and np.any(v)}
    close = lambda a, b: len(a) == len(b) and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= 0.9
    linked = [(a, b) for a in exact for b in exact if a < b and close(exact[a], exact[b])]
    groups = smallest_reached([i for i, _ in rows], linked)
    links = {i: sum(i in pair for pair in linked) for i, _ in rows}
    assert len(linked) > 200
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == \
        {i: (links[i], groups[i], groups[i] == i) for i, _ in rows}


def test_crowded_cells_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr("cadence.llm.vector_join.TILE_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(60, 8)), np.ones((60, 8)) + rng.normal(size=(60, 8)) * 0.1])
    found = vector_links(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [r["n_links"] for r in found.orderBy("vec_id").collect()] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_no_vectors_give_no_rows(spark):
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize(("shared", "own", "percent"), [(8, 1, 80), (16, 2, 80), (18, 1, 90)])
def test_small_sets_at_the_threshold_always_meet(shared, own, percent):
    rng, pairs = random.Random(3), 40_000
    word = lambda: f"w{rng.getrandbits(60)}"
    texts = []
    for _ in range(pairs):
        both = [word() for _ in range(shared)]
        texts += [" ".join(both + [word() for _ in range(own)]) for _ in range(2)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2 * pairs)), pa.array(texts)], ["id", "text"])
    met, first = set(), {}
    for keys in _block_keys(1, percent)([batch]):
        for key, row in zip(keys.column("block").to_pylist(), keys.column("id").to_pylist()):
            if first.setdefault(key, row) == row ^ 1:
                met.add(row // 2)
    assert len(met) == pairs


def test_vectors_travel_as_they_were_given():
    vectors = np.random.default_rng(5).normal(size=(500, 64)).astype(np.float32)
    unit = directions(vectors.astype(np.float64))
    blocks = Blocks(unit, 64, 0.9)
    batch = pa.record_batch({"id": pa.array(range(500)), "vector": pa.array(list(vectors), pa.list_(pa.float32()))})
    placed = list(_place(blocks, 64, np.float32)(iter([batch])))
    assert sum(part.nbytes for part in placed) < sum(part.num_rows for part in placed) * (64 * 4 + 40)
    # Coordinates must not depend on the rows that a vector is multiplied with.
    assert (blocks.codes(unit) == np.concatenate([blocks.codes(unit[k:k + 1]) for k in range(500)])).all()
