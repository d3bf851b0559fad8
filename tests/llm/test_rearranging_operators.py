"""Fill-in-the-middle texts, the filter audit and shards against brute force.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from climalytics.llm import fill_in_middle, filter_audit, shards
from climalytics.llm.wavelet import WaveletMatrix

CLASHING = ("doc_id long, text string, source string, size int, shard int, item int, mask int, part string, n int, "
            "cut int, text_hash int, bucket int, slot int")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(5)
    vocabulary = ["word", "Übung", "naïve", "x1", "A", "LOUD", "end.", "日本語", "tail\n", "#tag", "a-b", "𝄞clef"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(150)]
    texts += texts[:10] * 3 + ["copied many times " * 5] * 60
    texts += [None, "", "", " \t\n", "x", "é", "<P>", "a <M> b", "<" * 30, "<S" * 9, "word " * 30_000]
    rows = [(7 * i + 3, t, rng.choice(["news", "web", "", None])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + rows[:5] + [(None, "no id", "web"), (None, None, None), (None, texts[0], "web")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *[1] * 4, "p", *[1] * 5) for r in rows], CLASHING).repartition(5)


def test_ranks_match_counts():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, ends = WaveletMatrix(symbols, 3), np.arange(1001)
    for s in range(8):
        assert matrix.rank(s, ends).tolist() == [0, *np.cumsum(symbols == s).tolist()]
    assert WaveletMatrix(symbols[:0], 3).rank(1, np.zeros(2, np.int64)).tolist() == [0, 0]


def expected_form(doc_id, text, pattern):
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(pattern, text, re.DOTALL)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("unit, pattern", [("word", "[A-Za-z]+|[^A-Za-z]"), ("character", ".")])
def test_fill_in_middle_matches_brute_force_and_is_reversible(docs, rows, unit, pattern):
    found = fill_in_middle.fill_in_middle(docs, unit)
    found = found.withColumn("restored", fill_in_middle.restored(found.output, found.form)).collect()
    assert sorted(map(repr, ((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found))) == (
        sorted(repr((i, *expected_form(i, t, pattern))) for i, t, _ in rows))
    assert Counter(r.restored for r in found) == Counter(t or "" for _, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_markers_that_could_hide_in_texts_are_refused(docs):
    for markers in (("<P>", "<P>x", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, markers=markers)


def brute_masks(rows):
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                  100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)),
                  i is not None and i > smallest[text]]
        yield i, source or "", {f for f, bad in zip("ABCDE", failed) if bad}


def test_filter_audit_matches_applying_every_order(spark, docs, rows):
    labels = {i: (i % 2, int(i % 5 == 0)) for i, *_ in rows if i is not None and i % 3}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (4, None, None)],
                                  "doc_id long, quality int, toxic int")
    expected, shapley = defaultdict(lambda: [0] * 6), Counter()
    documents = list(brute_masks(rows))
    for order in map("".join, permutations("ABCDE")):
        for i, part, failed in documents:
            good, toxic = labels.get(i, (0, 0))
            gone = False
            for step, name in enumerate(order, 1):
                counts = expected[part, order, step]
                removed = name in failed and not gone
                counts[2] += name in failed and gone
                gone |= removed
                counts[0] += not gone
                counts[1] += removed
                counts[3] += failed == {name}
                counts[4] += removed and good
                counts[5] += removed and toxic
                shapley[part, name] += removed
    found = filter_audit.audited(docs, table).collect()
    assert len(found) == 3 * 600
    for r in found:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == (
            expected[r.part, r.filter_order, r.step])
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_unique_texts_are_cleared_and_repeats_never(spark):
    hashes = spark.range(20_000).selectExpr("xxhash64(if(id < 200, id div 2, id)) as text_hash", "id")
    passed = {r.id for r in hashes.where(filter_audit.may_repeat(hashes.select("text_hash"))).collect()}
    assert passed >= set(range(200)) and len(passed) < 2_000


def test_best_fit_uses_the_tightest_shard():
    sizes = np.array([6, 5, 4, 3, 2])
    assert shards.best_fit_decreasing(sizes, 10).tolist() == [0, 1, 0, 1, 1]
    rng = np.random.default_rng(2)
    for _ in range(20):
        sizes, rooms, expected = rng.integers(1, 60, 80), [], [0] * 80
        for i in np.argsort(-sizes, kind="stable"):
            fit = min(((r, s) for s, r in enumerate(rooms) if r >= sizes[i]), default=None)
            if fit is None:
                fit = (100, len(rooms))
                rooms.append(100)
            rooms[fit[1]] -= sizes[i]
            expected[i] = fit[1]
        assert shards.best_fit_decreasing(sizes, 100).tolist() == expected


def test_shards_are_even_whole_and_keep_equal_texts_together(docs, rows):
    found = shards.with_slots(shards.with_shards(shards.sized(docs), 4)).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len((t or "").encode()) + 1) for i, t, _ in rows)
    places, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        places[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        homes[r.text_hash].add(r.shard)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    # One text holds more than a quarter of all bytes and fills a shard of its own.
    assert sorted(places) == [0, 1, 2, 3] and all(len(h) == 1 for h in homes.values())
    rest = sorted(sizes.values())[:3]
    assert max(rest) < 1.05 * min(rest)


def test_a_group_larger_than_a_shard_is_spread(spark):
    docs = spark.range(4_000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('t', id), 'the same text') as text")
    sizes = shards.with_shards(shards.sized(docs)).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()


def test_shards_of_fixed_capacity_are_written_once_each(spark, docs, rows, scratch_dir):
    shards.write_shards(docs, f"{scratch_dir}/shards", capacity=200_000)
    back = spark.read.parquet(f"{scratch_dir}/shards").collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((i, t) for i, t, _ in rows)
    held = Counter()
    for r in back:
        held[r.shard] += len((r.text or "").encode()) + 1
    assert max(held.values()) <= 200_000 and len(held) == -(-sum(held.values()) // 200_000)


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert filter_audit.audited(none, labels).count() == 0
    assert shards.with_slots(shards.with_shards(shards.sized(none))).count() == 0
