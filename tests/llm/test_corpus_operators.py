"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climalytics.llm import (
    bwt_merge, corpus, decontamination, language_id, line_quality, near_duplicates, packing, quality_rules,
    repeated_text, token_files, url_rules)
from climalytics.llm.bwt_merge import smallest_owner
from climalytics.llm.corpus import tokenizer_path
from climalytics.llm.tokens import WordEncoder

WORD = r"[^\x20\x09-\x0D]+"
SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu".split()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Originals, exact and near copies, a shared passage, and odd texts."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(20, 300)) for _ in range(40)]
    passage = sentence(rng, 60)
    near = []
    for text in texts[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", " \n\t ", "one", "one two", "ONE  two", "é" * 80, "é" * 80 + "x", "na " * 400, "a\x00b " * 30]
    texts += near + texts[:5] + [f"{t} {passage} {t[::-1]}" for t in texts[20:28]] + odd
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, n int")


def test_near_duplicate_components_match_brute_force(docs, rows):
    sets = {}
    for i, text in rows:
        w = re.findall(WORD, lower(text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), component[i]) for i, s in sets.items()}


def test_repeated_rows_do_not_hide_links(spark):
    """Pairs that link with each other but not with the longer first document of their blocks."""
    rng, rows = random.Random(5), []
    for i in range(40):
        own = sentence(rng, 150).split()
        rows += [(10 * i, " ".join(own + sentence(rng, 110).split())), (10 * i + 1, " ".join(own)),
                 (10 * i + 2, " ".join(own[:-1] + ["changed"]))]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(i, i - i % 10 + min(i % 10, 1)) for i, _ in rows}


def test_one_row_of_each_group_stays(spark):
    a, b, c = (sentence(random.Random(i), 40) for i in range(3))
    rows = [(4, a), (4, a), (None, a), (None, b), (None, b), (7, c), (7, a), (3, a), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, a), (None, b), (7, c), (8, None), (9, "")], key=str)


def test_near_duplicate_steps_get_texts_in_small_batches(spark, monkeypatch):
    limits, write = [], corpus.stored
    monkeypatch.setattr(corpus, "stored", lambda df, name, limit=None: limits.append(limit) or write(df, name, limit))
    docs = spark.range(64, numPartitions=1).selectExpr("id as doc_id", "repeat('word ', 1000) || id as text")
    near_duplicates.near_duplicates(docs)
    assert limits and set(limits) == {corpus.BATCH_BYTES}
    sizes = docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], ["n"]) for b in batches), "n long")
    assert sizes.count() == 1
    assert write(sizes, "sizes", 20_000).agg(F.max("n")).first()[0] < 10


def test_repeated_passages_match_brute_force(docs, rows):
    first, expected = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = True
        if gone.any():
            kept = bytes(np.frombuffer(data, np.uint8)[~gone])
            expected[i] = (kept, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    found = repeated_text.changed_texts(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected


def test_merged_transforms_find_the_smallest_owner():
    rng = random.Random(1)
    for _ in range(60):
        depth = rng.choice([1, 2, 3, 5])
        texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 12))]
        owner = np.array([rng.randint(0, 9) for _ in texts])
        strings = {}
        for t, o in zip(texts, owner.tolist()):
            for i in range(len(t) - depth + 1):
                strings[t[i:i + depth]] = min(o, strings.get(t[i:i + depth], o))
        found = smallest_owner(texts, owner, depth, shard_bytes=rng.choice([3, 10, 1000]))
        assert [x.tolist() for x in found] == [
            [strings[t[i:i + depth]] for i in range(len(t) - depth + 1)] for t in texts]


def test_suffixes_are_sorted_again_only_while_they_tie(monkeypatch):
    rng, sizes, argsort = random.Random(6), [], np.argsort
    texts = [sentence(rng, 12).encode() for _ in range(200)] + [b"ab" * 60] * 2
    data = np.frombuffer(b"".join(texts), np.uint8)
    monkeypatch.setattr(bwt_merge.np, "argsort", lambda x, **how: sizes.append(len(x)) or argsort(x, **how))
    order, _ = bwt_merge.shard_transform(data, np.cumsum([0, *map(len, texts)]))
    suffixes = [(t[i:], n) for n, t in enumerate(texts) for i in range(len(t) + 1)]
    assert [suffixes[i] for i in order.tolist()] == sorted(suffixes)
    assert sum(sizes) < 3 * len(suffixes)


def test_word_encoder_equals_the_library():
    texts = ["", "  ", "Dog's it’s THE end.", "a\x1cb \x1d c", "<|endoftext|> a<|startoftext|>.", "12.5km 3,000 ½ ²",
             "É é́ ΣΑΣ Σ. straße", "日本語 テスト。", "don't!! 're", "a" * 3000 + " " + "!?" * 50, None, "ﬁ Å ǅ İstanbul"]
    encoder = WordEncoder(tokenizer_path())
    ids, ends = encoder.encode(pa.array(texts), end=9)
    for i, text in enumerate(texts):
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[ends[i]:ends[i + 1]].tolist() == expected + [9]


def test_packing_places_every_token_once():
    rng = random.Random(2)
    lengths = [rng.choice([0, 1, 7, 63, 64, 65, 500, rng.randint(1, 200)]) for _ in range(400)]
    sequences = packing.pack(lengths, 64)
    seen = sorted((d, s, n) for q in sequences for d, s, n in q)
    at = [0] * len(lengths)
    for d, s, n in seen:
        assert s == at[d] and n > 0
        at[d] += n
    assert at == lengths
    sizes = [sum(n for _, _, n in q) for q in sequences]
    assert all(s == 64 or s < 64 and s & (s - 1) == 0 for s in sizes) and sum(s < 64 for s in sizes) <= 6


def test_fill_finds_the_closest_sum():
    assert sum(k * n for k, n in packing.fill({3: 2, 5: 1, 9: 4}, [3, 5, 9], 12).items()) == 12
    assert sum(k * n for k, n in packing.fill({4: 3, 6: 1}, [4, 6], 9).items()) == 8


def test_packed_and_written_tokens_round_trip(docs, rows, scratch_dir):
    encoder = WordEncoder(tokenizer_path())
    ids = {i: encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    pieces = sorted(packing.packed_sequences(docs, tokenizer_path()).collect(), key=lambda r: (r.doc_id, r.start))
    packed: dict = {}
    for r in pieces:
        packed.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert packed == {i: x + [2] for i, x in ids.items()}
    folder = os.path.join(scratch_dir, "tokens")
    shards = token_files.write_token_files(docs, folder, tokenizer_path())
    start = 0
    for r in sorted(token_files.read_token_files(shards, folder).collect(), key=lambda r: r.doc_id):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids[r.doc_id] + [1])
        start += len(ids[r.doc_id]) + 1


def test_measures_match_brute_force(docs, rows):
    for r in quality_rules.measured(docs).collect():
        text = dict(rows)[r.doc_id] or ""
        words, places = re.findall(WORD, text), {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i:i + 5]), []).append(i)
        covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_verdict_does_not_depend_on_the_order_of_rules(docs):
    rows = quality_rules.measured(docs)
    names = list(quality_rules.RULES)
    verdicts = [rows.select("doc_id", quality_rules.passes(quality_rules.RULES, order)).orderBy("doc_id").collect()
                for order in (names, names[::-1])]
    assert verdicts[0] == verdicts[1]


def test_url_rules_longest_fit_and_mined_combination(spark):
    urls = ["http://a.net", "http://a.net/x", "HTTP://b.Example.NET/en/1?q=://z", "http://example.com/de/1",
            "http://notexample.com/de/1", "http://x.org/fr/", None, "no scheme", "http://h.info/spam/7?ad=1"]
    bad = [(100 + i, f"http://s{i}.info/spam/{i}?ad={i}", True) for i in range(40)]
    good = [(200 + i, f"http://s{i}.info/page/{i}", False) for i in range(40)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [r[:2] for r in bad + good],
                                  "page_id long, url string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in bad + good], "page_id long, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(pages, labels).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("a.net", "", None, "allow"), ("a.net", "/x", "net/", "block"),
        ("b.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/1", "example.com/de/", "block"),
        ("notexample.com", "/de/1", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("h.info", "/spam/7", None, "block")]
    assert all(found[200 + i][3] == "allow" for i in range(40))


def test_rules_learned_from_site_verdicts_hold_for_other_pages(spark):
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/pages.parquet")
    sites = url_rules.with_site(pages).withColumn("site", url_rules.site_rule(url_rules.SITE_RULES)).where(
        "site is not null").selectExpr("*", "site.verdict = 'block' as bad", "page_id % 4 = 2 as held_out")
    index = url_rules.mined_rules(sites.where("not held_out").select("page_id", url_rules.url_parts().alias("parts"), "bad"))
    held_out = sites.where("held_out")
    found = held_out.join(url_rules.blocked_urls(held_out, index), "url", "left_semi")
    right, n, bad = found.where("bad").count(), found.count(), held_out.where("bad").count()
    assert right / n > 0.9 and right / bad > 0.5
    verdicts = {r.verdict for r in url_rules.judged_urls(pages).where("rule is null").collect()}
    assert verdicts == {"allow", "block"}


def test_one_long_path_on_many_pages_is_mined_as_a_whole(spark):
    long = "/".join(f"folder{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(i, f"http://s{i}.info/{long}/{i}" if i % 2 else f"http://s{i}.info/page/{i}") for i in range(80)]
    rows += [(100, f"http://new.info/{long}"), (101, "http://new.info/folderaa/folderba")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(80)], "page_id long, bad boolean")
    found = {r.page_id: r.verdict for r in url_rules.judged_urls(pages, labels).collect()}
    assert found[100] == "block" and found[101] == "allow" and found[0] == "allow"


def test_pipeline_keeps_columns_whatever_they_are_called(spark, scratch_dir):
    """All stages on the smallest tables, with columns named like helpers and rows without id or text."""
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame([(None, "a text without an id " * 20), (10 ** 9, None), (10 ** 9 + 1, "")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).selectExpr(
        "*", "'r' as row", "'k' as kept", "'q' as line_quality", "doc_id as component_id", "1 as times")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, source), "stage")
        assert docs.schema.names == before.schema.names and 0 < docs.count() <= before.count()
        assert docs.where("row != 'r' or kept != 'k' or line_quality != 'q'").isEmpty()
    packed = corpus_pipeline.training_sequences(spark, docs, source)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_benchmark_is_found_reworded_but_only_consistently(spark):
    item = "Once Sam has 4 red apples and 6 green pears in 1 kg bags so how many fruits does Sam own now?"
    texts = [f"Before this. {item} After it.", item.replace("Sam", "Ann").replace("4", "9").replace("kg", "lb"),
             item.replace("Sam", "Ann", 1), "something else entirely that shares no window with it at all", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id int, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(0, 7, False), (1, 7, True), (2, 7, True)}


def test_benchmark_numbers_change_apart_but_names_together(spark):
    sums = "the farmer put 4 red apples and 4 green pears into the 4 old baskets near the 4 doors"
    names = "when Sam met Sam then Sam told Sam that Sam saw Sam while Sam and Sam ran with Sam"
    texts = [re.sub("4", lambda m, n=iter("5678"): next(n), sums), names.replace("Sam", "Ann"),
             re.sub("Sam", lambda m, n=iter("Ann Bob Cid Dan Eve Fay Gil Hal Ida".split()): next(n), names)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, sums), (2, names)], "item_id int, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(0, 1, True), (1, 2, True)}


def test_benchmark_copies_need_no_plain_words(spark):
    sums, short = "12 kg 7 lb 19 oz 30 mm 4 cm 26 km 8 ft 3 mi", "Name the largest moon"
    prose = "the old miller carried seven heavy sacks of flour over the narrow bridge"
    texts = [f"Solve this: {sums} please", "Now name the largest moon of all", prose.upper(), prose.title(),
             re.sub("[0-9]+", "5", sums), "the largest name moon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, sums), (2, short), (3, prose)], "item_id int, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(0, 1, False), (1, 2, False), (2, 3, False), (3, 3, False)}


def test_benchmark_is_found_in_texts_that_open_with_marks(spark):
    item = "the old miller carried seven heavy sacks of flour over the narrow bridge"
    texts = [f"-- {item}", "#", f"... {item} ..."]
    benchmark = spark.createDataFrame([(3, item)], "item_id int, text string")
    for i, text in enumerate(texts):  # each opens a piece of its own
        docs = spark.createDataFrame([(i, text)], "doc_id int, text string")
        assert [r.item_id for r in decontamination.benchmark_matches(docs, benchmark).collect()] == [3] * (item in text)


def test_repeated_rows_do_not_change_the_language_model(docs):
    known = docs.where("length(text) > 50").withColumn("lang", F.expr("if(doc_id % 2 = 0, 'a', 'b')"))
    once, often = (language_id.fit_language_codes(d) for d in (known, known.union(known).union(known.where("doc_id < 30"))))
    assert np.allclose(once["bits"], often["bits"], atol=1e-3) and np.allclose(once["bias"], often["bias"])


def test_held_out_accuracy(spark, sf_small):
    quality = line_quality.document_quality(spark, sf_small).join(
        spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "quality"), "doc_id").where("held_out")
    assert quality.selectExpr("avg(cast(predicted = quality as int))").first()[0] > 0.95
    languages = language_id.document_languages(spark, sf_small).join(
        spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert languages.selectExpr("avg(cast(lang_pred = lang as int))").first()[0] > 0.97
