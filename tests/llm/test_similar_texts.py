"""Near duplicates, benchmark leaks, line deduplication and quality grades against brute force and held-out rows."""

from __future__ import annotations

import pathlib
import random
import re

import numpy as np
import pytest

from tests.llm.rows import documents, words
from tradehub.llm import decontaminate, near_dup, quality
from tradehub.llm.components import connected_components
from tradehub.session import storage_root

BLANKS = " \t\n\x0b\x0c\r"


def split_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in BLANKS[1:]:
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w]


def shingles(text):
    w = split_words(text)
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def roots(n, pairs):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def expected_components(texts):
    sets, where = [shingles(t) for t in texts], {}
    for i, s in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in where.values() for i, a in enumerate(ids) for b in ids[i + 1:]}
    linked = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return [len(s) for s in sets], roots(len(texts), linked)


def edited(base, rng, edits):
    out = list(base)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"e{rng.randrange(10 ** 4)}"
    return " ".join(out)


def check_components(found, texts):
    sizes, components = expected_components(texts)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == list(zip(sizes, components, strict=True))


def test_near_duplicates_by_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "One\ttwo", "a b c d e f g", "a b c d e f g h", "\x1c a b c d", "É a b c d", "é a b c d"]
    for size in (7, 12, 20, 40, 80, 200, 700):
        for family in range(4):
            base = words(size, seed=size * 10 + family)
            texts += [edited(base, rng, rng.randrange(0, 2 + size // 25)) for _ in range(12)]
            texts += [" ".join(base[:cut]) for cut in (size - 1, size * 4 // 5, size * 3 // 4)]
    rng.shuffle(texts)
    check_components(near_dup.similarity_components(documents(spark, texts, extra=True)), texts)
    assert near_dup.similarity_components(documents(spark, [])).count() == 0


def test_near_duplicates_of_documents(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    check_components(near_dup.near_duplicates(spark, medium_dir), [r.text for r in rows])


def test_small_blocks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 2048)
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 8)
    monkeypatch.setattr(near_dup, "FEATURES_AT_ONCE", 50)
    rng = random.Random(4)
    base = words(150, seed=9)
    texts = [edited(base, rng, rng.randrange(12)) for _ in range(90)]
    check_components(near_dup.similarity_components(documents(spark, texts)), texts)


def test_barely_similar_sets_share_a_signature():
    rng = np.random.default_rng(7)
    for size in [*range(1, 60), *range(60, 900, 35)]:
        for _ in range(20):
            changed = size // 7                # 100 * common >= 75 * union still holds
            common = rng.integers(0, 1 << 63, size - changed, dtype=np.uint64)
            a, b = (np.unique(np.concatenate([common, rng.integers(0, 1 << 63, changed, dtype=np.uint64)])) for _ in range(2))
            cut = a[:-(-3 * size // 4)]        # the smallest subset that is similar
            assert np.intersect1d(near_dup.signatures(a), near_dup.signatures(b)).size
            assert np.intersect1d(near_dup.signatures(a), near_dup.signatures(cut)).size


def test_a_large_group_is_compared_in_portions(spark, monkeypatch):
    """However many blocks meet, the sets sent to comparisons at a time don't outgrow all sets."""
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 1024)
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 8)
    compare, sent = near_dup.similar_documents, []

    def counted(sets, meetings, *args):
        sent.append(meetings.count())
        return compare(sets, meetings, *args)
    monkeypatch.setattr(near_dup, "similar_documents", counted)
    rng = random.Random(5)
    base = words(150, seed=11)
    texts = [edited(base, rng, rng.randrange(12)) for _ in range(120)]
    check_components(near_dup.similarity_components(documents(spark, texts)), texts)
    assert sum(sent) > 5 * len(texts) and max(sent) < 3 * len(texts)


def test_blocks_of_a_large_group(spark):
    members = spark.range(20_000).selectExpr("1L as component", "900 + id % 3 as n", "id as doc_id")
    blocks = near_dup.in_blocks(members, 16)
    sizes = blocks.groupBy("block").agg({"*": "count", "n": "max"}).orderBy("block").collect()
    assert [r["count(1)"] for r in sizes] == [near_dup.BLOCK_DOCS] * 39 + [20_000 - 39 * near_dup.BLOCK_DOCS]
    assert [r["max(n)"] for r in sizes] == sorted(r["max(n)"] for r in sizes)
    # Documents are only sorted within a bucket of a group.
    specs = re.findall(r"windowspecdefinition\(([^)]*doc_id#[^)]*)", blocks._jdf.queryExecution().optimizedPlan().toString())
    assert specs and all("bucket#" in spec for spec in specs)


@pytest.mark.parametrize("seed", range(3))
def test_components_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 500)]
    links = spark.createDataFrame([*pairs, (1, 1), (None, 2)], "x long, y long")
    found = dict(connected_components(links).collect())
    expected = roots(501, pairs)
    assert found == {i: expected[i] for a, b in pairs if a != b for i in (a, b)}


def test_leaks_by_brute_force(spark):
    rng = random.Random(1)
    items = [" ".join(words(n, seed=n)) for n in (5, 9, 16, 40, 59, 300)] + [None, "", "tiny item"]
    texts = [None, "", "tiny item", "a tiny item here", *items[:6]]
    for _ in range(80):
        item = items[rng.randrange(6)].split()
        part = item[rng.randrange(1 + len(item) // 3):]
        body = words(rng.choice((10, 400, 6000)), seed=rng.randrange(10 ** 6))
        at = rng.randrange(len(body))
        texts.append("\n ".join([*body[:at], *(w.upper() for w in part), *body[at:]]))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(documents(spark, texts, extra=True), table).collect()}
    wanted = {(d, i) for i, item in enumerate(items) if shingles(item) for d, text in enumerate(texts)
              if len(shingles(item) & shingles(text)) >= 0.75 * len(shingles(item))}
    assert found == wanted
    assert decontaminate.contained_items(documents(spark, []), table).count() == 0
    docs = documents(spark, texts)
    assert decontaminate.without_items(docs, table.limit(0)).count() == len(texts)
    assert decontaminate.without_items(docs, table).count() == len(texts) - len({d for d, _ in wanted})


def test_pipeline_stages_judge_rows_by_their_text(spark):
    """Made-up rows that share ids, repeat, or have none: no text is lost, no copy and no leaked item stays."""
    text = [" ".join(words(40, seed=i)) for i in range(6)]
    rows = [(1, text[0]), (2, text[0]), (2, text[1]), (3, text[2]), (3, text[2]), (None, text[0]), (None, text[3]), (None, None), (4, ""), (None, text[4])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    kept = sorted(((r.doc_id, r.text) for r in near_dup.one_of_each(docs).collect()), key=str)
    assert kept == sorted([(1, text[0]), (2, text[1]), (3, text[2]), (None, text[3]), (None, None), (4, ""), (None, text[4])], key=str)
    items = spark.createDataFrame([(None, text[3]), ("a", text[1]), ("a", text[4])], "item_id string, text string")
    left = decontaminate.without_items(docs, items)
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([r for r in rows if r[1] not in (text[1], text[3], text[4])], key=str)


def test_quality_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/../sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/../sf0.1/labels.parquet").where("doc_id is not null")
    known, held_out = labels.where("pmod(xxhash64(doc_id), 4) > 0"), labels.where("pmod(xxhash64(doc_id), 4) = 0")
    graded = quality.fitted_grades(docs, known).join(quality.ratings(held_out), "doc_id").select("grade", "accepted").collect()
    share = {g: np.mean([r.accepted for r in graded if r.grade == g]) for g in range(3)}
    assert share[2] > 0.95 and share[0] < 0.35 and share[1] < 0.25


def test_quality_of_odd_rows(spark):
    docs = documents(spark, [None, "", "word", "x" * 100_000, "a b c"], extra=True)
    rows = quality.fitted_grades(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == 5 and all(0 < r.p_good < r.expected_grade < 2 for r in rows)
    labels = spark.createDataFrame([(0, 1, 0), (2, None, None), (None, 1, 1), (4, 0, 1), (4, 0, 1)], "doc_id long, quality int, toxic int")
    assert quality.fitted_grades(docs, labels).count() == 5


def folders_left(spark, job):
    """Kinds of intermediate tables that a job leaves behind."""
    root = pathlib.Path(storage_root(spark).removeprefix("file:")) / "llm"
    before = set(root.glob("*"))
    job()
    return {folder.name.rsplit("-", 1)[0] for folder in set(root.glob("*")) - before}


def test_small_groups_compared_together(spark):
    rng = random.Random(5)
    kinds = [[rng.randrange(300) for _ in range(60)] for _ in range(80)]
    group = np.sort(np.array([rng.randrange(40) for _ in range(400)]))
    group = np.unique(group, return_inverse=True)[1]
    sets = [np.unique([x if rng.random() < 0.93 else rng.randrange(300) for x in kinds[2 * g + rng.randrange(2)]]) for g in group.tolist()]
    at = [np.flatnonzero(group == g).tolist() for g in range(group[-1] + 1)]
    pairs = [(a, b) for rows in at for a in rows for b in rows
             if a < b and 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    found = near_dup.links_of(group, sets, 75, near_dup.joined_sets)
    assert roots(len(sets), found) == roots(len(sets), pairs) and pairs


def test_near_duplicates_delete_their_tables_of_shingles(spark):
    texts = [" ".join(words(80, seed)) for seed in range(10)]
    left = folders_left(spark, lambda: near_dup.similarity_components(documents(spark, texts + [t + " end" for t in texts])).collect())
    assert "set-sizes" in left and not left & {"sketches", "samples", "candidate-sets", "sets", "signatures"}
