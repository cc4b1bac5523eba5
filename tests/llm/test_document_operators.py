"""Document operators against plain Python versions, on rows with every oddity and on empty tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_force
from chainlog.llm import byte_bpe, chunk_fingerprints, packing, perplexity, simhash
from chainlog.llm.line_dedup import drop_repeated_lines
from chainlog.llm.secret_scan import RULES, find_secrets, redacted


def both(rows):
    return rows + [rows[30]]


def test_repeated_lines(documents, no_documents, rows):
    kept = drop_repeated_lines(documents)
    assert kept.columns == documents.columns + ["n_lines", "n_dropped"]
    got = Counter(tuple(r) for r in kept.select("doc_id", "n_lines", "n_dropped", "text").collect())
    assert got == Counter(brute_force.kept_lines(both(rows)))
    assert sum(r[2] for r in got) > 10
    assert drop_repeated_lines(no_documents).count() == 0


def test_a_line_shared_by_most_documents_is_answered_in_parts(spark, monkeypatch):
    monkeypatch.setattr("chainlog.llm.line_dedup.LOOKUPS_PER_TASK", 20)
    monkeypatch.setattr("chainlog.llm.line_dedup.KEYS_PER_SHARD", 3)
    rows = [(k, f"A line that all hold\nown line of {k // 2}\nanother of {k // 3}") for k in range(200)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "text").collect()) == brute_force.kept_lines(rows)


def test_near_duplicates(documents, no_documents, rows):
    got = Counter(tuple(r) for r in simhash.near_duplicates(documents).collect())
    assert got == Counter(brute_force.near_groups(both(rows)))
    assert len({r[2] for r in got}) < len({r[0] for r in got}) - 3
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("per_task", [2_000, 2_000_000])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, distance, per_task):
    """Against all pairs, with one address and with many that are worked on in parts."""
    monkeypatch.setattr(simhash, "VARIANTS_PER_TASK", per_task)
    rng = np.random.default_rng(distance)
    prints = {int(x) for x in rng.integers(0, 2**64, 15, np.uint64)}
    for x in list(prints) * 8:
        for bit in rng.choice(64, rng.integers(1, 6), replace=False):
            x ^= 1 << int(bit)
        prints.add(x)
    own = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(own[:, None] ^ own[None, :]) <= distance
    want = simhash._roots(len(own), *np.nonzero(near))
    table = spark.createDataFrame([(int(x),) for x in own.view(np.int64)], "fingerprint bigint")
    links = np.array([tuple(r) for r in simhash.linked_fingerprints(table, distance).collect()], np.int64).reshape(-1, 2)
    a, b = (np.searchsorted(own, links[:, k].view(np.uint64) if len(links) else []) for k in (0, 1))
    assert (simhash._roots(len(own), a.astype(int), b.astype(int)) == want).all()


def test_secrets(documents, no_documents, rows):
    found = find_secrets(documents).select("doc_id", "text", "secrets", redacted("text", "secrets").alias("hidden")).collect()
    kinds = [rule.kind for rule in RULES]
    assert len(found) == len(rows) + 1
    for r in found:
        spans = [(s["start"], kinds.index(s["kind"]), s["end"]) for s in r["secrets"]]
        assert [s for s in spans if s[1] < 3] == brute_force.secrets(r["text"])
        assert not brute_force.secrets(r["hidden"])
    assert sum(len(r["secrets"]) for r in found) > 20
    assert find_secrets(no_documents).count() == 0


def test_tokens_of_known_services(spark):
    """All tokens are made up."""
    tokens = {
        "github": "ghp_" + "a1B2" * 9,
        "github_fine": "github_pat_" + "11AB" * 5 + "_" + "x9Yz" * 14,
        "slack": "xoxb-" + "1234567890-" * 2 + "AbCd" * 6,
        "stripe": "sk_live_" + "4eC3" * 6,
        "web_token": ".".join(["eyJ" + "hbGc" * 5, "eyJ" + "zdWI" * 6, "s-_9" * 8]),
    }
    rows = [(kind, f"é use {token}, then go") for kind, token in tokens.items()]
    rows += [("", f"{token[:12]} is too short") for token in tokens.values()]
    found = find_secrets(spark.createDataFrame(rows, "kind string, text string")).collect()
    for r in found:
        end = 6 + len(tokens.get(r["kind"], ""))
        assert [tuple(s) for s in r["secrets"]] == ([(r["kind"], 6, end)] if r["kind"] else [])


def test_known_words_have_the_tokenizers_ids(tokenizer_dir):
    """A mark after each letter of every script: where it joins a combining mark, it must not be cut off."""
    from tokenizers import Tokenizer

    source = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    letters = [chr(c) for c in range(0x250)] + [chr(c) for c in range(0x250, 0x30000) if chr(c).isalpha() and (c % 7 == 0 or 0x590 < c < 0x1200)]
    texts = [f"Ab{c}{mark} z" for c in letters for mark in ".,"] + ["BELEDİYESİ, x"]
    want = Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)
    got = packing.WordEncoder(source).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [x.ids for x in want]


def test_words_are_looked_up_once_and_read_by_the_model(tokenizer_dir, monkeypatch):
    """Words of letters up to U+00FF, with any marks after them, cost no call of the whole tokenizer."""
    from tokenizers import Tokenizer

    source = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    letters = "".join(chr(c) for c in range(0xAA, 0x100) if chr(c).isalpha())
    texts = ["Élan, GRÖSSE... straße élan,*** Elan$$$", f"a{letters}b {letters}!?", "élan GRÖSSE, élan", ""]
    want = Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)
    encoder = packing.WordEncoder(source, known_words=3)
    read, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: read.append(text) or ids(text))
    for _ in range(2):  # the second time after words were forgotten
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [x.ids for x in want]
    assert not any(c.isalpha() for text in read for c in text.replace(encoder._break, ""))

    monkeypatch.setattr(encoder, "_ids", lambda text: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        encoder.encode(["x1 élan"])
    monkeypatch.setattr(encoder, "_ids", ids)
    assert encoder.encode(texts[:1]) == [np.array(want[0].ids, "<u4").tobytes()]


def test_packing(documents, no_documents, rows, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.tokenize(documents, path).cache()
    packed = packing.pack(pieces.drop("ids")).collect()
    by_doc = {}
    for r in pieces.collect():
        by_doc.setdefault(r["doc_id"], {})[r["start"]] = r["ids"]
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(x for _, x in sorted(by_doc[doc].items())) == np.array(ids, "<u4").tobytes()
        assert len(by_doc[doc]) == -(-len(ids) // 4096)
    assert Counter((r["doc_id"], r["piece"]) for r in packed) == Counter((r["doc_id"], r["piece"]) for r in pieces.collect())
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 4096) + 1
    assert packing.pack(packing.tokenize(no_documents, path).drop("ids")).count() == 0


def test_packing_plan_is_near_the_bound():
    counts = np.bincount(np.random.default_rng(0).integers(20, 1800, 20_000), minlength=4097) * 40
    plan = packing.packing_plan(counts, 4096)
    packed = np.zeros_like(counts)
    for lengths, n in plan:
        assert sum(lengths) <= 4096
        np.add.at(packed, list(lengths), n)
    assert (packed == counts).all()
    assert sum(n for _, n in plan) <= 1.005 * (counts * np.arange(4097)).sum() / 4096


def test_byte_tokens_equal_tiktoken_and_decode_to_the_text(documents, rows, tokenizer_dir):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    known = {token: k for k, token in enumerate(byte_bpe.tokens_by_rank(ranks))}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    ids = documents.select("text", byte_bpe.encode("text", ranks).alias("ids"), byte_bpe.round_trip("text", ranks).alias("trip"))
    for r in ids.select("*", byte_bpe.decode("ids", ranks).alias("decoded")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == reference.encode_ordinary(r["text"] or "")
        assert r["decoded"] == r["trip"]["decoded"] == (r["text"] or "").encode()
        assert r["trip"]["ids"] == r["ids"]


def test_fingerprints_follow_the_texts(documents, rows):
    marked = documents.withColumn("print", chunk_fingerprints.text_fingerprint("text"))
    found = chunk_fingerprints.with_next(marked, "doc_id", ["doc_id", "text", "print"])
    assert found.columns == [*marked.columns, "next"]
    share = chunk_fingerprints.containment("print", "next.print").alias("share")
    got = found.select("doc_id", "text", "print", "next", share).collect()
    order = sorted(doc for doc, _ in both(rows))
    assert Counter((r["doc_id"], r["next"]["doc_id"]) for r in got) == Counter(zip(order, order[1:] + order[:1]))
    prints = {}
    for r in got:
        assert prints.setdefault(r["text"] or "", r["print"]) == r["print"]
        assert r["next"]["text"] == dict(rows)[r["next"]["doc_id"]]
        assert 0 <= r["share"] <= 1 and (r["share"] == 1 or r["print"] != r["next"]["print"])
    long = max((text for _, text in rows if text and text.count("the") > 500), key=len)
    half = long[: len(long) // 2] + "".join(reversed(long[len(long) // 2 :]))
    data = lambda text: (np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    a, b, c = (chunk_fingerprints._fingerprints(*data(text))[0] for text in (long, half, "shifted by some words " + long))
    assert 0.45 < chunk_fingerprints.contained_share(a, b) < 0.55
    assert chunk_fingerprints.contained_share(a, c) > 0.95


def test_quality_counts(documents, no_documents, rows):
    got = perplexity.judge_quality(documents).collect()
    texts = dict(rows)
    assert Counter(r["doc_id"] for r in got) == Counter(doc for doc, _ in both(rows))
    for r in got:
        counts = brute_force.text_counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["base_failed"] and r["kept"])
    assert perplexity.judge_quality(no_documents).count() == 0


def test_perplexity_rejects_what_does_not_read_like_its_language(spark):
    import random

    rng = random.Random(1)
    syllables = ["the", "an", "er", "on", "re", "ou", "ly", "st", "ble", "ing"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(120))
    noise = lambda: " ".join("".join(rng.choices("qxzjkwvbpfgmy79", k=6)) for _ in range(120))
    rows = [(k, noise() if k % 40 == 7 else prose(), "en") for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    dropped = {r["doc_id"] for r in perplexity.judge_quality(table).where("not kept").collect()}
    assert dropped == {k for k in range(400) if k % 40 == 7}


def test_strewn_marks_shouting_and_tables_are_rejected(spark):
    """Made-up prose of which a few texts were spoilt; the rest stays. What many texts did would be a habit of the language."""
    import random

    rng = random.Random(2)
    syllables = ["the", "an", "er", "on", "re", "ou", "ly", "st", "ble", "ing"]
    words = lambda: ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(150)]
    spoil = {
        1: lambda own: " ".join(w + rng.choice(["%%%", "***", "###"]) for w in own),
        2: lambda own: " ".join(own).upper(),
        3: lambda own: " | ".join(own),
    }
    rows = [(k, spoil.get(k, " ".join)(words()), "en") for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    dropped = {r["doc_id"] for r in perplexity.judge_quality(table).where("not kept").collect()}
    assert dropped == set(spoil)


@pytest.mark.parametrize("block_bytes", [300, perplexity.BLOCK_BYTES])
def test_surprise_is_that_of_a_plain_model(spark, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", block_bytes)
    texts = [(doc, (text or "")[:400], "ab"[doc % 2]) for doc, text in rows]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, lang string").repartition(3)
    got = {r["doc_id"]: r["surprise"] for r in perplexity.judge_quality(table).collect()}
    for language in "ab":
        own = [(doc, text) for doc, text, x in texts if x == language]
        for (doc, _), surprise in zip(own, brute_force.surprises([text for _, text in own])):
            assert abs(got[doc] - surprise) < 1e-4


def test_the_model_grows_with_the_text(spark):
    import random

    def entries(n):
        rng = random.Random(3)
        text = "".join(rng.choices("abcdefghij ", k=n))
        counts = Counter(perplexity.byte_sequences(np.frombuffer(text.encode(), np.uint8), np.array([0, n])).tolist())
        model = perplexity.kneser_ney(spark.createDataFrame(list(counts.items()), "sequence bigint, n bigint"))
        return model.count()

    assert entries(20_000) > 1.5 * entries(10_000)
