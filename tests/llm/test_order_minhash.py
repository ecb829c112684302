"""Order-sensitive fingerprints against a slow version, and how they follow edits."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from countersign.llm import order_minhash
from countersign.llm.hashing import mixed


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmé", k=rng.randint(2, 8))) for _ in range(words))


def likeness(one: str, other: str) -> float:
    digits = order_minhash.DIGITS
    parts = [(one[i: i + digits], other[i: i + digits]) for i in range(0, len(one), digits)]
    filled = [p for p in parts if p != ("0" * digits,) * 2]
    return sum(a == b for a, b in filled) / len(filled) if filled else 1.0


def slow_tuples(text: str) -> list[tuple[str, ...]]:
    """The selected k-mers of each range in the order of the text, one k-mer at a time."""
    k, seen, ranges = order_minhash.LETTERS, {}, [[] for _ in range(order_minhash.TUPLES)]
    for at in range(len(text)):
        kmer = (text + "\0" * k)[at: at + k]
        plain = int(order_minhash.kmer_hashes(np.array([ord(c) for c in kmer], np.uint32))[0]) >> 24
        number = seen[kmer] = seen.get(kmer, -1) + 1
        numbered = int(mixed(np.array([(plain + number * 0x9E3779B97F4A7C15) % 2**64], np.uint64))[0])
        ranges[numbered >> 58].append((numbered >> 36, at, kmer))
    return [tuple(kmer for _, _, kmer in sorted(sorted(r)[: order_minhash.SELECTED], key=lambda x: x[1])) for r in ranges]


def test_tuples_are_equal_where_the_slow_ones_are():
    rng = random.Random(3)
    texts = [made_up_text(rng, 60)]
    for _ in range(12):  # each text is the one before with a few changes
        words = texts[-1].split(" ")
        words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += ["ab " * 50, "ab " * 49, "short", ""]
    prints, slow = order_minhash.fingerprints(texts), [slow_tuples(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            for i in range(order_minhash.TUPLES):
                digits = slice(i * order_minhash.DIGITS, (i + 1) * order_minhash.DIGITS)
                assert (prints[a][digits] == prints[b][digits]) == (slow[a][i] == slow[b][i])


def test_likeness_falls_with_edits_and_with_moved_text():
    rng = random.Random(4)
    text = made_up_text(rng, 400)
    words = text.split(" ")
    few, many = list(words), list(words)
    for at in rng.sample(range(400), 8):
        few[at] = "edited"
    for at in rng.sample(range(400), 120):
        many[at] = "edited"
    halves = words[200:] + words[:200]
    same, near, far, moved, other = order_minhash.fingerprints([text, " ".join(few), " ".join(many), " ".join(halves), made_up_text(rng, 400)])
    assert likeness(same, near) > 0.7 > likeness(same, far)
    assert likeness(same, near) > likeness(same, moved) > likeness(same, other) and likeness(same, other) < 0.05


def test_batches_and_parts_of_long_texts_do_not_matter(monkeypatch):
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randint(0, 300)) for _ in range(30)] + [None, "", "x", "ab " * 900]
    whole = order_minhash.fingerprints(texts)
    assert whole == [order_minhash.fingerprints([t])[0] for t in texts]
    monkeypatch.setattr(order_minhash, "KMERS", 500)
    assert whole == order_minhash.fingerprints(texts)


def test_column_and_its_likeness(spark):
    rng = random.Random(6)
    text = made_up_text(rng, 80)
    rows = [(1, text, "x"), (2, text, None), (2, text, None), (3, text + " and more", "x"), (4, None, "x"), (5, "", "x")]
    docs = order_minhash.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, `finger.print` string"))
    found = docs.collect()
    assert docs.columns == ["doc_id", "text", "finger.print", "fingerprint"]
    assert sorted((r.doc_id, r.text or "", r["finger.print"]) for r in found if r["finger.print"]) == sorted((i, t or "", x) for i, t, x in rows if x)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5] == "0" * len(prints[1])
    pairs = docs.select("doc_id", order_minhash.likeness("fingerprint", F.lit(prints[1])).alias("likeness")).collect()
    assert all(r.likeness == likeness(prints[r.doc_id], prints[1]) for r in pairs)
    again = order_minhash.with_fingerprint(docs)
    assert again.columns[-1] == "fingerprint_" and all(r.fingerprint == r.fingerprint_ for r in again.collect())
    assert order_minhash.with_fingerprint(docs.limit(0)).collect() == []
