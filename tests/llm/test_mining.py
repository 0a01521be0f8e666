"""Hard negatives and phrases against brute force over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import hard_negatives, phrases
from cadence.llm.hard_negatives import mine_hard_negatives, multiply
from cadence.llm.phrases import mine_phrases

VECTORS = "vec_id long, label int, embedding array<double>, codes string, `a.b` int"


def test_split_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns, most in ((0, 5, 3, 9), (65, 64, 131, 300), (200, 257, 129, 1 << 27), (64, 64, 64, 1 << 28)):
        a, b = rng.integers(-most, most, (rows, inner)), rng.integers(-most, most, (inner, columns))
        assert (multiply(a, b) == (a.astype(object) @ b.astype(object))).all()


def brute_negatives(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) and x < 1e6 for x in v)]
    found = []
    for anchor, own, v in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, label, w in usable if i != anchor and len(w) == len(v))
        for top, positive, _ in [s for s in scored if s[2] == own][:5]:
            near = [s for s in scored if s[2] != own and 80 * top >= 100 * s[0] >= 100 * top][:5]
            found += [(anchor, positive, k + 1, i, -top, -score) for k, (score, i, _) in enumerate(near)]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "STRIP", 4)
    rng = random.Random(3)
    bases = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    vector = lambda: [round(x + rng.gauss(0, 0.3), 1) for x in rng.choice(bases)]  # rounded, so that many scores tie
    rows = [(k, rng.choice([0, 1, 2, None]), vector()) for k in range(300)]
    rows += [(300, 1, None), (310, 1, []), (320, 1, [math.nan] * 6), (330, 1, [math.inf] + [0.0] * 5), (340, 1, [None] * 6),
             (350, 1, [0.0] * 6), (351, 1, [1e9] * 6), (360, 1, [1.0] * 3), (361, 1, [2.0] * 3), (362, 2, [1.9] * 3)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], VECTORS)
    found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_negatives(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def brute_phrases(rows, least, most):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    phrases = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    found = []
    for (lang, *words), a in phrases.items():
        n = sizes[lang]
        cuts = [(1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        inside = lambda q: len(q) > len(words) + 1 and q[0] == lang and any(
            list(q[k:k + len(words)]) == words for k in range(1, len(q) - len(words) + 1))
        if any(b >= a and inside(q) for q, b in phrases.items()):
            continue
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])], n))
    found.sort()
    ranks = Counter()
    for lang, score, a, phrase, l, r, n in found:
        ranks[lang] += 1
        if ranks[lang] <= most:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n, -score


def test_phrases_match_brute_force(spark, monkeypatch):
    for name, value in (("GROUP_POINTERS", 500), ("NUMBERED", 12), ("SPLIT_SHARE", 60), ("PART_BYTES", 2000), ("HELD_POINTERS", 900)):
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(4)
    words = ["of", "The", "the", "new", "york", "été", "a", "b", "c", "x" * 300]
    weights = [9, 5, 5, 3, 3, 1, 1, 1, 1, 1]
    text = lambda: "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
    rows = [(rng.choice(["en", "fr", None]), text()) for _ in range(300)]
    rows += [("en", "one very common line of words")] * 200 + [("de", None), ("de", ""), ("en", " "), ("en", "the " * 4000)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, words string, `a.b` int")
    for most in (15, 2000):
        found = mine_phrases(docs.repartition(4), least=20, most=most).collect()
        assert sorted(tuple(r) for r in found) == sorted(brute_phrases(rows, 20, most))
    assert mine_phrases(docs.limit(0)).count() == 0
