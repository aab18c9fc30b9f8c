"""Source divergence, the Merkle manifest and top-k search against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENTS
from tradehub.llm import divergence, manifest, top_k

EXTRA = ("1 as tree", "2 as at", "3 as size", "4 as block", "5 as term", "6 as n", "7 as digest", "8 as witness")


def made_up_documents(spark, n: int, seed: int = 1, sources: int = 5):
    """Rows with nulls, repeated ids and rows, one large source, and text in several scripts."""
    rng = random.Random(seed)
    kinds = ["Alpha", "beta", "gamma-delta", "ÉCOLE", "日本", "x1y", "don't", "ſß", "\n", "\n\n"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(n):
        text = " ".join(kinds[min(int(rng.expovariate(0.05)), len(kinds) - 1)] for _ in range(rng.randrange(30)))
        source = None if i % 50 == 7 else "s0" if i % 3 == 0 else f"s{rng.randrange(sources)}"
        rows.append((None if i == 5 else i - i % 41 // 40, None if i % 17 == 3 else text, rng.choice(["en", "fr", None]), source, len(text)))
    rows += rows[:2] + [(n, "only here", "xx", "a", 9), (n + 1, "", "xx", "b", None), (n + 2, "one", "yy", "a", 3)]
    return spark.createDataFrame(rows, DOCUMENTS), rows


def plain_audit(rows, min_documents=3, listed=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = {}

    def add(lang, source, part, values):
        for rank, (item, value) in enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1):
            if part == "pair" or rank <= listed:
                out[lang, source, part, item] = (value, rank)

    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        groups = {source: {t: c[t] for t in kept} for (at, source), c in counts.items() if at == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def shares(group):
            return {t: 1 + 10**9 * (n + 1) // (sum(group.values()) + len(kept)) for t, n in group.items()}

        p = {source: shares(group) for source, group in groups.items()}
        q = shares(whole)
        for source, group in groups.items():
            add(lang, source, "pair", [(other, sum((p[source][t] - p[other][t])**2 // p[other][t] for t in kept)) for other in groups if other != source])
            add(lang, source, "term", [(t, (p[source][t] - q[t])**2 // q[t]) for t in kept if group[t] and p[source][t] > q[t]])
    return out


@pytest.mark.parametrize("segment,block", [(4096, 32), (16, 2)])
def test_source_divergence(spark, monkeypatch, segment, block):
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block)
    docs, rows = made_up_documents(spark, 400)
    found = divergence.audit(docs.selectExpr("*", *EXTRA), listed=20).collect()
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in found} == plain_audit(rows, listed=20)
    assert len(found) == len(plain_audit(rows, listed=20))
    assert divergence.audit(docs.limit(0)).count() == 0


def test_large_counts_are_divided_exactly(spark):
    n, size = 3 * 10**12 + 7, 10**13 + 9
    exact = 1 + 10**9 * (n + 1) // size
    assert divergence.shares(np.array([n, 0]), size).tolist() == [exact, 1 + 10**9 // size]
    row = spark.range(1).select(divergence.share(F.lit(n), F.lit(size)).alias("p")).first()
    assert row.p == exact


def test_equal_subtrees_are_one_node():
    trees = divergence.SegmentTrees(np.array([[1, 2, 0, 0, 1, 2, 0, 0], [0, 0, 1, 2, 0, 0, 0, 0]]))
    assert [len(left) for _, left, _ in trees.levels] == [2, 3, 2]
    pair, a, b, places = trees.meet(0, np.array([1]))
    assert sorted(zip(a.tolist(), b.tolist(), places.tolist(), strict=True)) == [(0, 0, 2), (0, 1, 1), (0, 2, 1), (1, 0, 2), (2, 0, 2)]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root, and for every leaf the siblings on its way up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for at in below[node]:
                    proofs[at] += "".join(nodes[other] for other in run if other != node)
        below = [[at for node in run for at in below[node]] for run in runs]
        nodes = [h(*[nodes[node] for node in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest(spark, levels):
    docs, rows = made_up_documents(spark, 300, sources=12)
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0] or 0, plain_leaf(row), row))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda v: v[:3])]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    expected = Counter()
    for s, above in zip(order, upper, strict=True):
        for (_, _, leaf, row), proof in zip(sorted(sources[s], key=lambda v: v[:3]), trees[s][1], strict=True):
            expected[row[0], leaf, trees[s][0], root, h(proof + above), "\n" not in (row[1] or "")] += 1
    copies = docs.selectExpr("*", *EXTRA, "replace(text, '\n', '') as copy")
    found = manifest.verify_copies(copies, "copy", levels).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == expected
    assert all(r.verified == (r.folded_root == root) for r in found)
    assert manifest.manifest(docs.limit(0)).count() == 0
    assert manifest.manifest(docs.limit(1)).first().witness == []


def test_top_k(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 0.3, (300, 9)).round(2).tolist()
    values[40:90] = [values[40]] * 50                                   # many equal scores
    values[7], values[8], values[9], values[10], values[11] = None, [1.0, None], [math.nan] * 9, [math.inf] * 9, [2.5, -1.0]
    values[20], values[60] = [0.0] * 9, []
    rows = [(i, v, 1) for i, v in enumerate(values)] + [(None, values[0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    usable = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(values) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = top_k.quantised(vectors, "vec_id", "embedding")
    for low_bits, block_rows, k in ((0, 1000, 5), (1, 70, 20), (3, 100, 20), (1, 100, 400)):
        found = top_k.search(top_k.build_index(whole, block_rows), whole.where("vec_id % 20 = 0"), k, low_bits).collect()
        expected = set()
        for i in (i for i in usable if i % 20 == 0):
            scores = sorted((-sum(a * b for a, b in zip(usable[i], v)), j) for j, v in usable.items() if j != i)
            expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)}
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    nothing = whole.limit(0)
    assert top_k.search(top_k.build_index(nothing), whole.where("vec_id = 0"), 5).count() == 0
    assert top_k.search(top_k.build_index(whole), nothing, 5).count() == 0
