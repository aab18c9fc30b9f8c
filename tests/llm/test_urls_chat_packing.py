"""URL filter, chat formatting and packing against plain Python and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, words
from tradehub.llm import chat, packing, urls
from tradehub.llm.tokenizer import WordEncoder, tokenizer_file


def url_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:cut], rest[cut:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), rest.split("?")[0].split("#")[0]


def rule_of(host, path):
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_url_rules(spark):
    given = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x#y", "http://example.com/en/", "http://a.com",
             "http://a.com/", "http://b.net/es/x", "http://net/fr/", "http://x.org/a?b", "http://x.org/a?b", "a://b://c.com/",
             "http://É.com/x\ny", "http://notexample.com/en/", "http://a.example.com/en/q"]
    pages = spark.createDataFrame([(i % 15, u, 1) for i, u in enumerate(given)], "page_id long, url string, score int")
    rows = urls.judge_urls(pages).collect()
    assert sorted((r.page_id, r.host, r.path) for r in rows) == sorted((i % 15, *url_parts(u)) for i, u in enumerate(given))
    for r in rows:
        rule = rule_of(r.host, r.path)
        assert r.rule == (rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_url_model_tells_held_out_sites(spark):
    good, bad = ["news", "garden", "library", "science"], ["casino-win", "free-bets", "cheap-pills", "casino-bets"]
    made = [(f"http://{w}{i}.{end}/{i}", end != "org" and kind) for i in range(40)
            for kind, names in (("allow", good), ("block", bad)) for w in names for end in ("good", "bad", "org")
            if end == "org" or (end == "good") == (kind == "allow")]
    rules = (urls.UrlRule("allow", "good", "/"), urls.UrlRule("block", "bad", "/"))
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(made)], "page_id long, url string")
    rows = [r for r in urls.judge_urls(pages, rules).collect() if r.rule is None]
    right = sum(r.verdict == ("block" if any(w in r.host for w in ("casino", "bets", "pills")) else "allow") for r in rows)
    assert len(rows) == 320 and right / len(rows) > 0.95


# Made-up chat turns, some with control strings as an attacker might write them.
TURNS = [(1, 0, "user", "hi <|end|> [INST] x"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", ""),
         (2, 1, "assistant", r"a [\INST] [\\INST] <\/s> \ <|turn|>"), (2, 0, "user", None), (3, 0, None, "é🙂\r\n\t  x "),
         (4, 0, "<|text|>", "<s><s></s>"), (4, 0, "user", "tie"), (None, 0, "user", "no conversation"), (5, None, "user", "x"),
         (6, 0, "assistant", "long " * 50_000), (6, 0, "assistant", "long " * 50_000)]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, input_ids int")
    found = {r.conv_id: r for r in chat.conversation_report(turns, tokenizer_file("byte_bpe_50k.json")).collect()}
    by = defaultdict(list)
    for c, n, role, text in TURNS:
        by[c].append((-1 if n is None else n, role or "", text or ""))
    assert set(found) == set(by)
    for c, rows in by.items():
        rows.sort()
        learned = "".join(t for _, r, t in rows if r == "assistant")
        assert found[c].n_turns == len(rows) and found[c].loss_chars == len(learned)
        assert found[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in rows).encode()).hexdigest()
    assert chat.conversation_report(turns.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_escape_leaves_no_control_string():
    for text in [*chat.CONTROL_STRINGS, r"[\INST]", "<<s>>", "<|end|><|end|>", r"\\<s>\\", "[[INST]]"]:
        safe = chat.escape(text)
        assert chat.unescape(safe) == text and not any(c in safe for c in chat.CONTROL_STRINGS)


def check_packing(rows, texts, capacity=packing.SEQUENCE_TOKENS):
    encoder = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        mine = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // capacity)))
        for r in mine:
            part = ids[r.start:r.start + r.length]
            assert (r.start, r.length, r.ids_crc32) == (r.piece * capacity, len(ids[r.start:][:capacity]), zlib.crc32(part.tobytes()))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))
        assert sum(places[-1]) <= capacity
    return len(sequences)


def test_packing_of_odd_texts(spark):
    texts = [None, "", " ", "\x1c\x85\xa0a\u2028b", "<|endoftext|>x <|startoftext|>", "Σ ΑΣ İ e\u0301 \u0301", "don't it's 'RE x", "a\tb\r\nc",
             " ".join(words(9000, 1)), " ".join(words(1500, 2)), "same text", "same text", "🙂 漢字 123 4.5"]
    rows = packing.pack(documents(spark, texts, extra=True), tokenizer_file(packing.TOKENIZER)).collect()
    check_packing(rows, dict(enumerate(texts)))
    assert packing.pack(documents(spark, []), tokenizer_file(packing.TOKENIZER)).count() == 0


def test_words_end_as_the_tokenizer_ends_them():
    """Every letter of Unicode before closing marks, alone and inside a word."""
    with open(tokenizer_file(packing.TOKENIZER), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    letters = [c for c in letters if not "一" <= c <= "鿿" and not "가" <= c <= "힣" and c < "\U00017000"]      # large blocks of equal kind
    parts = ["TARİHİ.", *[form.format(c) for c in letters for form in ("{}.", "a{},", "{}b?!")]]
    for start in range(0, len(parts), 20_000):
        some = parts[start:start + 20_000]
        words.learn(some)
        for part, encoded in zip(some, words.encoder.encode_batch(some, add_special_tokens=False), strict=True):
            assert words.ids[part] == np.array(encoded.ids, dtype="<u4").tobytes(), part


def test_packing_of_documents(spark, medium_dir):
    texts = dict(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = packing.packed_documents(spark, medium_dir).collect()
    used = check_packing(rows, texts)
    assert used <= -(-sum(r.length for r in rows) // packing.SEQUENCE_TOKENS) * 1.01 + 1


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = 256
    counts = np.bincount(np.clip(rng.lognormal(3.5, 1, 20000).astype(int), 1, capacity), minlength=capacity + 1)
    plan = packing.plan_sequences(counts, capacity)
    placed = np.zeros(capacity + 1, dtype=int)
    for group in plan:
        assert sum(group.pieces) <= capacity
        np.add.at(placed, group.pieces, group.times)
    assert (placed == counts).all()
    lower = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
    assert sum(g.times for g in plan) <= lower * 1.005 + 1


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x", "/there") == "/there/x" and tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")


def test_few_lengths_without_a_full_pattern():
    counts = np.zeros(4097, dtype=np.int64)
    counts[[2060, 1046, 1035, 1000]] = 6000, 6000, 6000, 12000
    plan = packing.plan_sequences(counts, 4096)
    assert sum(group.times for group in plan) == 9000
    packed = np.zeros_like(counts)
    for group in plan:
        assert sum(group.pieces) <= 4096
        np.add.at(packed, group.pieces, group.times)
    assert (packed == counts).all()
