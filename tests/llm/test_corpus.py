"""Corpus operators against plain Python over small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from countersign.llm import byte_repeats, exact, hosts, jaccard, language, lines, mixing, packing, passages, quality
from countersign.llm.hashing import find_words, word_hashes
from countersign.llm.tables import BATCH_BYTES, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def made_up_rows() -> list[tuple]:
    """Random prose with exact and near copies, shared passages and lines, nulls, empty and repeated rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(w + rng.choice(["", "", ",", ".\n"]) for w in rng.choices(vocabulary, k=n))
    base, passage, line = prose(120), prose(60), "This line stands in many texts."
    rows = [(i, prose(rng.randint(0, 150)), "en", f"host{i % 3}", "x") for i in range(40)]
    rows += [(40 + i, base, "en", "host0", None) for i in range(5)]
    for i in range(8):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((50 + i, " ".join(words), "en", None, "x"))
    rows += [(60 + i, f"{prose(20)} {passage} {prose(20)}", "en", "host1", "x") for i in range(4)]
    rows += [(70 + i, f"{prose(9)}\n  {line.upper()}\t\n{prose(9)}\n{line}", "en", "host2", "x") for i in range(4)]
    rows += [(80, None, None, None, None), (81, "", "en", "host1", "x"), (82, " \n\t", "en", "host1", "x"), (83, "ab " * 500, "en", "host1", "x"),
             (84, "one two", "en", "host1", "x"), (85, "One  TWO", "en", "host1", "x"), (86, "x\0y", "en", "host1", "x"), (1, rows[1][1], "en", "host1", "x")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated(texts: list, length: int) -> list[np.ndarray]:
    """Flags of the units that a window found more than once covers, by comparing all windows."""
    seen = defaultdict(list)
    for i, units in enumerate(texts):
        for at in range(len(units) - length + 1):
            seen[tuple(units[at: at + length])].append((i, at))
    covered = [np.zeros(len(units), bool) for units in texts]
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            covered[i][at: at + length] = True
    return covered


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_repeated_bytes(docs, rows, shard_bytes):
    texts = [(t or "").encode() for _, t, *_ in rows]
    want = Counter((r[0], len(t), bytes(b for b, gone in zip(t, flags) if not gone)) for r, t, flags in zip(rows, texts, repeated(texts, 60)))
    found = byte_repeats.drop_repeated_bytes(docs, length=60, shard_bytes=shard_bytes).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == want


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_repeated_passages(docs, rows, shard_bytes):
    texts = [WORD.findall(t or "") for _, t, *_ in rows]
    want = Counter((r[0], len(t), int(flags.sum()), " ".join(w for w, gone in zip(t, flags) if not gone)) for r, t, flags in zip(rows, texts, repeated(texts, 12)))
    assert Counter(map(tuple, passages.drop_repeated_passages(docs, length=12, shard_bytes=shard_bytes).collect())) == want


def test_long_prefixes_split_large_groups():
    units = np.array([1, 2, 3, 1, 2, 3, 1, 2, 4, 1, 5], np.int32)
    groups = list(passages.prefix_groups(units, np.arange(8), most=2, depth=3))
    assert all(len(g) <= 2 or shared == 3 for g, shared in groups)
    assert {0, 3} <= {int(i) for g, _ in groups for i in g}
    assert sorted(int(i) for g, _ in groups for i in g) == list(range(8))
    assert any({0, 3} <= set(g.tolist()) for g, _ in groups)


@pytest.mark.parametrize("most", [3, 1000])
def test_deep_nodes_are_the_maximal_repeats(most):
    rng = np.random.default_rng(8)
    for _ in range(40):
        size, least = int(rng.integers(5, 60)), 2
        words = np.append(rng.integers(0, 3, size), np.full(size + 1, 9)).astype(np.int32)
        words[size] = 8  # ends the text
        places = defaultdict(list)
        for start in range(size):
            for end in range(start + least, size + 1):
                places[tuple(words[start:end].tolist())].append(start)
        want = {passage: set(at) for passage, at in places.items() if len(at) > 1
                and len({int(words[i - 1]) for i in at}) > 1 and len({int(words[i + len(passage)]) for i in at}) > 1}
        got = {}
        for group, shared in passages.prefix_groups(words, np.arange(size), most, least):
            leaves, common = passages.sorted_leaves(words, group, shared, size + 1)
            nodes = passages.maximal_repeats(words, leaves, passages.inner_nodes(common, least))
            for depth, first, last in zip(*nodes):
                got[tuple(words[leaves[first]: leaves[first] + depth].tolist())] = set(leaves[first: last + 1].tolist())
        assert got == want


def test_word_hashes_tell_crafted_words_apart():
    word = b"a"
    while len(word) < 1 << 21:  # a Thue-Morse sequence, whose complement has the same polynomial hash modulo a power of two
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    texts = [word, word.translate(bytes.maketrans(b"ab", b"ba")), word[:2048], word[2048:4096], b"x " * 9 + word]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found = find_words(data, offsets)
    by_word = defaultdict(set)
    for start, end, value in zip(found.start, found.end, word_hashes(data, found)):
        by_word[data[start:end].tobytes()].add(int(value))
    assert len(by_word) == 5 and len(set.union(*by_word.values())) == 5


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = np.tile(rng.integers(1, 4, rng.integers(1, 30)).astype(np.uint8), 3)
        held = text.tobytes()
        order = sorted(range(len(held)), key=lambda i: held[i:])
        assert byte_repeats.suffix_array(text).tolist() == order
        shared = [len(os.path.commonprefix([held[a:], held[b:]])) for a, b in zip(order, order[1:])]
        assert byte_repeats.common_prefixes(text, np.array(order)).tolist() == shared


def test_similar_documents(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = [r[0] for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    want = Counter((r[0], len(s), c) for r, s, c in zip(rows, sets, component))
    assert Counter(map(tuple, jaccard.similar_documents(docs).collect())) == want
    kept = [r.doc_id for r in jaccard.drop_similar(docs).collect()]
    assert set(kept) == {r[0] for r, c in zip(rows, component) if r[0] == c}


def test_similar_documents_near_the_limit(spark):
    """Made-up word lists of 100 to 400 words; each second one changes or lacks about as many as a similar text may."""
    rng = random.Random(8)
    texts = []
    for i in range(120):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(100, 400))]
        changed = [*words]
        for at in rng.sample(range(len(words)), round(len(words) * rng.uniform(0.01, 0.04) * (i % 2))):
            changed[at] = "changed"
        texts += [" ".join(words), " ".join(changed[: round(len(words) * rng.uniform(0.72, 1 if i % 2 else 0.78))])]
    sets = [{tuple(t.split()[i: i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    linked = [100 * len(a & b) >= 75 * len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [found[2 * i + 1] == 2 * i for i in range(120)] == linked and 20 < sum(linked) < 100


def test_only_groups_that_share_enough_are_compared(spark):
    """Groups 1 and 2 share one shingle of 1000, groups 3 and 4 share 150 of them."""
    entries = [(0, 1, 0, 1000), (0, 2, 0, 1000)] + [(1 + i, group, i, 1000) for i in range(150) for group in (3, 4)]
    index = jaccard._in_components(spark.createDataFrame(entries, "shingle long, group long, place long, size long"), None)
    assert [tuple(r) for r in jaccard._between_components(index, 75).collect()] == [(4, 3)]


def test_equal_documents(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = Counter((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    assert Counter(map(tuple, exact.duplicate_groups(docs).collect())) == want
    left = exact.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_quotient_filters_merge_without_loss():
    values = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    values = np.concatenate([values, values[:100], values[:10]])
    parts = [exact.CountingQuotientFilter.of(p) for p in np.array_split(values, 7)]
    merged = exact.CountingQuotientFilter.merged([exact.CountingQuotientFilter.unpacked(p.packed()) for p in parts])
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == Counter(values.tolist())


def test_repeated_lines(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    held = defaultdict(list)
    for doc_id, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(k := key(x)) < 20 or len(held[k]) < 3 or doc_id == max(held[k])]
        want[doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)] += 1
    assert Counter(map(tuple, lines.drop_repeated_lines(docs).collect())) == want


def test_host_rules(spark):
    good = " ".join(f"word{i}" for i in range(30))
    bad = "the same eight words come again and again " * 5
    rows = [(i, good, "tidy") for i in range(20)] + [(20 + i, bad, "messy") for i in range(19)] + [(40, good, "messy"), (41, None, None), (42, "#a <b>\nx\nx", None)]
    found = {r.doc_id: r for r in hosts.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].kept for i in range(20)) and not found[40].kept and not found[40].base_failed
    assert found[20].n_repeat_words == 40 and found[0].n_repeat_words == 0
    assert tuple(found[42])[1:6] == (4, 7, 3, 1, 0) and found[41].n_words == 0


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, long = spark.conf.get(setting), spark.range(0, 300, 1, 1).selectExpr("repeat('made up ', 10000) AS text")
    found = [r["bytes"] for r in stored(long.mapInArrow(sizes, "bytes long"), "batch-sizes").collect()]
    assert sum(found) >= 300 * 80_000 and max(found) < BATCH_BYTES + 200_000
    assert spark.conf.get(setting) == before


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mix(docs, shard_words=500).collect()
    again = mixing.mix(docs.repartition(7), shard_words=500).collect()
    assert Counter(map(str, found)) == Counter(map(str, again))
    assert all(r.taken == r.size * len(r.shards) <= 3 * r.size for r in found)
    assert {r.doc_id: r.size for r in found} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    source, taken = {r[0]: r[3] for r in rows}, Counter()
    for r in found:
        taken[source[r.doc_id], r.target] += r.taken
    assert all(abs(n - target) <= max(r.size for r in found) / 2 for (_, target), n in taken.items())
    mixed = mixing.mixed_documents(docs, shard_words=500)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in found)


def test_targets_share_what_full_sources_leave():
    assert mixing.targets(np.array([10.0, 100, 100]), np.array([5.0, 2, 1]), 3).tolist() == [30, 120, 60]


def test_quotas_split_exactly():
    quotas = np.array([1000, 10, 0, 333])
    shares = mixing.split_quotas(quotas, 7, np.random.default_rng(0))
    assert shares.shape == (7, 4) and (shares.sum(axis=0) == quotas).all() and np.ptp(shares.sum(axis=1)) <= 7


def test_packing(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack(docs, path, size=64, keep_ids=True).collect()
    tokens = [np.array([*e.ids, 1], "<u4") for e in Tokenizer.from_file(path).encode_batch([t or "" for _, t, *_ in rows], add_special_tokens=False)]
    want = Counter((r[0], k, ids[at: at + 64].tobytes()) for r, ids in zip(rows, tokens) for k, at in enumerate(range(0, len(ids), 64)))
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in found) == want
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [at for at, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 64
    room = []  # best-fit decreasing, for comparison
    for length in sorted((r.length for r in found), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(64 - length)
    assert len(sequences) <= len(room)


def train_quality(spark, rows):
    """A model trained on texts with their labels."""
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, quality int")
    return quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))


def test_quality_training_counts_copies_once(spark):
    rng = random.Random(4)
    labelled = [(" ".join(rng.choices(words.split(), k=30)), label) for words, label in (("clear plain useful", 1), ("buy click now", 0)) for _ in range(40)]
    once, often = (train_quality(spark, rows) for rows in (labelled, labelled + labelled[:1] * 500))
    assert once == often


def test_only_texts_with_repeated_fingerprints_are_compared(docs, rows, monkeypatch):
    tables, store = {}, exact.stored
    monkeypatch.setattr(exact, "stored", lambda df, name: tables.setdefault(name, store(df, name)))
    exact.duplicate_groups(docs)
    sizes = Counter(t or "" for _, t, *_ in rows)
    assert tables["compared-digests"].count() == sum(n for n in sizes.values() if n > 1)


def test_pipeline_returns_the_token_ids(spark, docs, rows):
    found = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter((i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t, *_ in rows)
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == want


def test_tokens_of_words_with_known_parts(rows):
    """Made-up words of characters that are easily cut, composed or lower-cased in another way, and a special token."""
    rng = random.Random(4)
    pool = [*"abcSTé'\"<|>.,-_19 \n\t\x1c\x85\xa0ßÀ×÷ªº²½µſİΣσςКа漢\u0301\u2028\u212a", "'s", "'LL", "<|endoftext|>", " the", " don't"]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(3000)] + [t for _, t, *_ in rows]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids.tolist() for ids in packing.tokenized(pa.array(texts), path)] == [e.ids for e in want]
    packing._known.cache_clear()
    packing.tokenized(pa.array(["Known words, (words) KNOWN!", "known, words!"]), path)
    known = packing._known(path)
    assert not known.words and {p for p in known.parts if p.isalpha()} == {"known", "words"}


def test_packing_plans_use_every_piece_once():
    rng = np.random.default_rng(2)
    for _ in range(40):
        counts = np.zeros(33, np.int64)
        counts[1:] = rng.integers(0, 9, 32) * (rng.random(32) < 0.4)
        used = np.zeros(33, np.int64)
        for pattern, turns in packing.plan_packing(counts, 32):
            assert sum(pattern) <= 32 and turns > 0
            np.add.at(used, list(pattern), turns)
        assert (used == counts).all()


def test_language_model_on_held_out_text(spark):
    kinds = {"aa": "kolu mira tesu", "bb": "schrift werk durch", "cc": "éta çor ñun"}
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choices(kinds[lang].split(), k=12))
    train = spark.createDataFrame([(text(k), k) for k in kinds for _ in range(30)] + [("x", None), (None, "aa")], "text string, lang string")
    model = language.train(train)
    asked = spark.createDataFrame([(i, text(k), k) for i, k in enumerate([*kinds] * 5)] + [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")], "doc_id long, text string, score string")
    found = language.with_language(asked, model, "found", "sure").collect()
    assert all(r.found == r.score and 0 <= r.sure <= 1 for r in found) and len(found) == 18
    assert language.keep_identified(asked, model).count() == 15


def test_other_columns_may_have_any_name(spark):
    rows = [(i, "the same text" if i % 2 else f"text number {i}", "en", "x", i) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `dot.ted` string, dropped int")
    left = exact.drop_duplicates(language.keep_identified(docs, language.train(docs)))
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [r for r in rows if r[0] % 2 == 0 or r[0] == 7]


def test_quality_model_on_held_out_text(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(80))
    bad = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=5)).upper() + "!!" for _ in range(80))
    model = train_quality(spark, [(f(), q) for f, q in ((good, 1), (bad, 0)) for _ in range(60)] + [(None, 1), ("x", None)])
    asked = spark.createDataFrame([(i, (good, bad)[i % 2]()) for i in range(40)] + [(40, None), (41, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score(asked, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(40)) and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 42


def test_empty_tables(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language.train(nothing)
    for result in (byte_repeats.drop_repeated_bytes(nothing), passages.drop_repeated_passages(nothing), jaccard.similar_documents(nothing), jaccard.drop_similar(nothing),
                   exact.duplicate_groups(nothing), exact.drop_duplicates(nothing), lines.drop_repeated_lines(nothing), hosts.judge(nothing), mixing.mix(nothing),
                   mixing.mixed_documents(nothing), packing.pack(nothing, path), language.keep_identified(nothing, model)):
        assert result.collect() == []
