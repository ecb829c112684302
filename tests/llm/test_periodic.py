"""Runs of repeated words against a comparison at every distance."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from countersign.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        same, i = [a == b for a, b in zip(words, words[q:])] + [False], 0
        while i < len(same):
            to = same.index(False, i)
            length, part = to - i + q, words[i: to + q]
            if to > i and length >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = to + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Random words from small vocabularies, with stretches repeated, some of them within others."""
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 6, "a " * 5, "é b " * 9, "x\0y x\0y " * 8]
    for _ in range(300):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = words[at: at + rng.randint(1, 9)] * rng.randint(2, 7)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_runs_and_what_stays(spark):
    rows = [(i, text, "x") for i, text in enumerate(made_up_texts())]
    rows.append(rows[20])
    found = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, `ru.ns` string").repartition(3)).collect()
    want = Counter((i, "x", str(runs_of(WORD.findall(t or ""))), collapsed(WORD.findall(t or ""))) for i, t, _ in rows)
    assert Counter((r.doc_id, r["ru.ns"], str([tuple(x) for x in r.runs]), r.collapsed) for r in found) == want


def test_texts_are_split_in_parts(monkeypatch):
    texts = [t for t in made_up_texts() if t]
    whole = periodic.word_numbers(texts)
    monkeypatch.setattr(periodic, "_PART", 3)
    parts = periodic.word_numbers(texts)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all() and whole[2] == parts[2]


def test_a_very_long_run():
    words = ["start"] + [f"w{i}" for i in range(70_000)] * 5 + ["end"]
    units, first, _ = periodic.word_numbers([" ".join(words)])
    assert periodic.find_runs(units, first).tolist() == [[1, 350_001, 70_000]]
    assert len(periodic.find_runs(*periodic.word_numbers([" ".join(words[: 70_000 * 3])])[:2])) == 0


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, runs int")
    found = periodic.collapse_runs(empty)
    assert found.columns == ["doc_id", "runs", "runs_", "collapsed"] and found.collect() == []
    assert periodic.find_runs(np.array([0, 1]), np.array([0, 1, 2])).shape == (0, 3)
