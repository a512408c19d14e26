"""The corpus operators against brute-force versions on small made-up texts.

``ODD`` rows hold what every operator must stand: NULL ids and texts, empty and
blank texts, repeated rows, ties, long texts and columns named like results.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from stockcast.llm import (decontamination, html_extraction, jaccard_join, language_id, license_scan, line_dedup, packing, quality_classifier,
                           repetition, sharding, token_ids)
from stockcast.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, score string, n_lines string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "rt lm ns st ck".split()]


def made_text(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


BASE = made_text(1, 120)
ODD = [(1, BASE, "en", "x", "y"), (2, BASE, "en", "x", "y"), (2, BASE, "en", "x", "y"), (3, None, None, None, None), (4, "", "en", "x", "y"),
       (5, " \n\t ", "en", "x", "y"), (None, "one two", "en", "x", "y"), (6, BASE.replace(BASE.split()[60], "changed", 1), "en", "x", "y"),
       (7, made_text(2, 30_000), "en", "x", "y"), (8, "Ünï ♥ 12 \U0001F600", "de", "x", "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(spark, odd, empty):
    rows = [(i, made_text(i, 60), "aa") for i in range(30)] + [(i, made_text(i, 60)[::-1].replace("a", "ü"), "bb") for i in range(30)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_models(language_id.count_trigrams(train))
    fresh = spark.createDataFrame([(0, made_text(99, 20), "aa"), (1, made_text(98, 20)[::-1].replace("a", "ü"), "bb"), (2, "xqzvw " * 80, None)], "doc_id long, text string, lang string")
    found = language_id.identify(fresh, model).collect()
    assert [(r.lang_pred == r.lang, r.accepted) for r in found] == [(True, True), (True, True), (False, False)]
    judged = language_id.identify(odd, model)
    assert judged.count() == len(ODD) and judged.where("lang_pred = 'und'").count() == 3
    assert language_id.keep_identified(odd, model).columns == odd.columns
    assert language_id.fit_models(language_id.count_trigrams(empty)) is None
    assert {r.lang_pred for r in language_id.identify(odd, None).collect()} == {"und"}


def test_probabilities_of_a_context_sum_to_one():
    counts = np.random.default_rng(3).integers(0, 4, (64, 64, 64)) * (np.random.default_rng(4).random((64, 64, 64)) < 0.02)
    triple, double, _ = language_id._kneser_ney(counts.astype(float))
    assert np.allclose(triple.sum(2), 1) and np.allclose(double.sum(1), 1)


def test_license_templates(spark, odd, empty):
    lead, automaton = license_scan.compile_template("licensed by {2} under [the] terms")
    accepts = lambda text: bool(automaton.search(license_scan.as_words(text.encode())))
    assert lead == b" licensed by " and accepts("Licensed by A B, under terms") and accepts("licensed by x under THE terms!")
    assert not accepts("licensed by a b c under terms") and not accepts("licensed by x under these terms") and not accepts("unlicensed by x under terms")
    docs = spark.createDataFrame([(1, "So: CC-BY, cc by! All rights reserved."), (2, "Released under the terms of the MIT License")], "doc_id long, text string")
    one, two = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (8, 3, 1, 5, "cc-by,reserved")
    assert (two.base_labels, two.labels, two.template_words) == ("", "mit-notice", {"mit-notice": 0})
    assert license_scan.scan_licenses(odd).count() == len(ODD) and license_scan.scan_licenses(empty).count() == 0


def test_whole_license_wording(spark):
    full = license_scan.TEMPLATES["mit"].replace("[including the next paragraph] ", "").replace("(noninfringement|non infringement)", "non-infringement").replace("{12}", "the authors or copyright holders")
    lesser = "free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    texts = [full, full.replace("tort or otherwise", "tort"), full[:full.index("in no event")], "Licensed under the MIT License.", lesser, "Available under the Apache License 2.0"]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit", "", "", "mit-notice", "gpl,gpl-notice", "apache-2.0"]


def test_lines_of_many_batches(spark, odd, empty):
    rows = [(i, f"  Shared Line\t\nown {i}\n\n{'pair' if i < 2 else 'single ' + str(i)}") for i in range(6)] + [(9, None), (10, "shared line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = line_dedup.LineRuns(spark, scratch_path(spark, "runs"), fanout=2)
    for part in range(5):
        runs.add(docs.where(f"coalesce(doc_id, 0) % 5 = {part}"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.cut_common_lines(docs, runs, min_docs=3).collect()}
    assert got[0] == ("own 0\n\npair", 4, 1) and got[9] == ("", 1, 0) and got[10] == ("", 1, 1)
    runs = line_dedup.LineRuns(spark, scratch_path(spark, "runs"))
    runs.add(odd)
    cut = line_dedup.cut_common_lines(odd, runs, min_docs=3, counts=False)
    assert cut.columns == odd.columns and cut.count() == len(ODD)
    assert line_dedup.cut_common_lines(empty, runs).count() == 0


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_brute_force(spark, odd, empty):
    pick, rows = random.Random(5), []
    for i in range(220):
        words = made_text(i // 110 + 50, 90 + 60 * (i // 110)).split()
        for _ in range(pick.choice([0, 1, 2, 3, 4, 5])):
            words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    shared = made_text(7, 15)
    rows += [(300 + i, f"{shared} {made_text(1000 + i, pick.choice([3, 20, 200]))}") for i in range(80)]
    rows += [(i, text) for i, text, *_ in ((d[0] and d[0] + 500, *d[1:]) for d in ODD) if i]
    sets, root = [grams(text) for _, text in rows], list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    want = Counter((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))
    got = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert Counter(map(tuple, got.collect())) == want
    assert jaccard_join.link_documents(empty).count() == 0


def test_near_duplicates_shuffle_only_texts_that_may_link(spark, monkeypatch):
    tables, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        tables[os.path.basename(path).split("-")[0]] = self._df
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = [(i, made_text(i, 40)) for i in range(500)] + [(500, made_text(7, 40) + " more"), (None, made_text(8, 40) + " more")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        groups = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        texts = tables["texts"].collect()
        plan = [tables["texts"]._jdf.queryExecution().executedPlan()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    moved = []
    for node in plan:
        plan.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange" and "_text" in node.output().mkString():
            moved.append(node.metrics().apply("shuffleRecordsWritten").value())
    assert {row.doc_id: row.component_id for row in groups}[500] == 7
    assert {row._text for row in texts} >= {rows[7][1], rows[500][1]}
    assert moved and max(moved) < 20


def test_repetition_equals_brute_force(spark, odd, empty):
    texts = [made_text(1, 40) + " " + made_text(1, 25) + " " + made_text(2, 9), "a " * 50, BASE, "x y\nx y\n\n#", None]
    got = repetition.score_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        words = (text or "").split()
        spans = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(spans)
        covered = {j for i, span in enumerate(spans) if count[span] > 1 for j in range(i, i + 8)}
        longest = max((n for n in range(8, len(words)) if len({tuple(words[i:i + n]) for i in range(len(words) - n + 1)}) < len(words) - n + 1), default=0)
        assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (len(words), len(covered), longest)
    assert got[3].n_dup_lines == 1 and got[3].n_symbols == 1 and got[2].kept
    assert repetition.score_repetition(odd).count() == len(ODD) and repetition.score_repetition(empty).count() == 0


def test_packing_round_trip(odd, empty):
    ranks = packing.default_ranks()
    encoder = packing.encoding(packing.read_ranks(ranks))
    pieces = packing.pack(odd, ranks).toPandas()
    windows = pieces.groupby("sequence_id").length.sum()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in windows)
    assert all((g.sort_values("offset").length.cumsum().shift(fill_value=0) == g.sort_values("offset").offset).all() for _, g in pieces.groupby("sequence_id"))
    ids = np.array(encoder.encode_ordinary(ODD[8][1]) + [1], "<u4")
    own = pieces[pieces.doc_id == 7].sort_values("start")
    assert own.length.sum() == len(ids)
    assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    assert pieces.length.sum() == sum(len(encoder.encode_ordinary(row[1] or "")) + 1 for row in ODD)
    assert packing.pack(empty, ranks).count() == 0


@pytest.mark.parametrize("shard_rows", [400, 100, 30])
def test_related_documents_share_windows(spark, shard_rows):
    def about(topic: int, i: int) -> str:
        pick, letters = random.Random(1000 * topic + i), random.Random(topic)
        own = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)]
        return " ".join(pick.choice(own if pick.random() < 0.5 else WORDS) for _ in range(40))

    docs = spark.createDataFrame([(60 * i + topic, about(topic, i)) for i in range(6) for topic in range(60)], "doc_id long, text string")
    pieces = packing.pack(docs.repartition(3), packing.default_ranks(), window=512, shard_rows=shard_rows).toPandas()
    pieces["topic"] = pieces.doc_id % 60
    shares = pieces.groupby(["sequence_id", "topic"]).length.sum().groupby("sequence_id").max()
    assert shares.sum() / pieces.length.sum() > 0.75


def test_neighbours_among_unused_rests():
    pick = np.random.default_rng(5)
    rests = [pick.zipf(1.3, 60).clip(max=199).astype(np.uint32) for _ in range(80)]
    idf, unused = pick.random(200) + 0.1, np.ones(80, bool)
    index, lengths = packing.Neighbours(rests, idf), np.array([60] * 80)
    size = len(index.docs)
    for seed in range(0, 60, 3):
        unused[seed:seed + 3] = False
        counts = np.array([np.bincount(ids, minlength=200) for ids in rests])
        weights = idf * counts * (packing.K1 + 1) / (counts + packing.K1 * (1 - packing.B + packing.B * lengths / 60)[:, None])
        score = weights[:, np.unique(rests[seed])].sum(1)
        found = index.ranked(rests[seed], unused)
        assert set(found) == set(np.flatnonzero((score > 0) & unused))
        assert (np.diff(score[found]) < 1e-9).all()
    assert len(index.docs) < size / 2


def test_grouping_keeps_one_worker_a_task(spark, monkeypatch):
    path = scratch_path(spark, "vectors")
    rows = np.random.default_rng(6).standard_normal((90, packing.SKETCH)).astype(np.float32)
    spark.createDataFrame([(i << 56, bytearray(row.tobytes())) for i, row in enumerate(rows)], "lot long, vector binary").write.parquet(path)
    vectors, plans = spark.read.parquet(path), []
    kind, apply = type(vectors), type(vectors).mapInArrow

    def spy(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return apply(self, *args, **kwargs)

    monkeypatch.setattr(kind, "mapInArrow", spy)
    _, places, shards = packing.group_rests(vectors, 20)
    assert len(places) > 1 and shards > 1
    assert len(plans) > 2 and not any("MapInArrow" in plan for plan in plans)


def test_benchmark_items(spark, odd, empty):
    items = spark.createDataFrame([(i, made_text(200 + i, 25), made_text(300 + i, 6)) for i in range(40)] + [(99, None, None), (98, "", "")], "item_id long, text string, answer string")
    leak = lambda i: f"{made_text(200 + i, 25).upper()}! {made_text(300 + i, 6)}"
    docs = spark.createDataFrame([(1, f"{made_text(8, 300)} {leak(7)} {made_text(9, 300)}"), (2, made_text(10, 900)), (3, leak(3) + " " + leak(4)), (4, made_text(205, 25))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.match_items(docs, items, answer="answer").collect()}
    assert found == {(1, 7), (3, 3), (3, 4)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items, answer="answer").orderBy("doc_id").collect()] == [2, 4]
    assert decontamination.drop_contaminated(odd, items).columns == odd.columns
    assert decontamination.match_items(odd, items.limit(0)).count() == 0 and decontamination.match_items(empty, items).count() == 0


def test_short_answers(spark):
    items = spark.createDataFrame([(1, made_text(401, 12), "Paris"), (2, made_text(402, 12), "in 1912"), (3, "Mount Kenya", None)], "item_id long, text string, answer string")
    texts = [f"{made_text(8, 50)} {made_text(401, 12)}? Paris. {made_text(9, 50)}", f"{made_text(402, 12)}: in 1912", f"{made_text(402, 12)}: 1912 in", "On mount Kenya, at noon", made_text(401, 12)]
    found = decontamination.match_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items, answer="answer")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (3, 3)}


def test_ring(spark, odd, empty):
    docs = spark.range(3001).selectExpr("id doc_id", "cast(id as string) text")
    placed = sharding.shard_rows(docs, 16).toPandas()
    assert sorted(placed.groupby("shard").size().unique()) == [187, 188]
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    grown = sharding.shard_rows(docs, 17).toPandas().merge(placed, on="doc_id")
    assert (grown.shard_x != grown.shard_y).mean() < 0.35
    assert sharding.shard_rows(odd, 4).count() == len(ODD) and sharding.shard_rows(empty, 4).count() == 0


def test_pages(spark):
    own = lambda i: f"Text {i} &amp; more"
    rows = [(i, f"http://a.example/{i}", f"<body><div class=top>Same on all</div><nav><p>Menu {i}</p></nav><div class=body><p>{own(i)}<br>end<p>Two\n lines</div><!-- x --><script>'</p>'</script></body>") for i in range(8)]
    rows += [(20, "http://b.example/", "<p>Out</p><article><h1>Head</h1><p>Body <b>bold</p><div class='comments'>No</div></article><footer>F</footer>"), (21, None, None), (22, "odd", ""), (23, None, "a < b <p")]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Text 3 & more end\nTwo lines"
    assert got[20] == "Head\nBody bold" and got[21] == "" and got[22] == "" and got[23] == "a < b"


def test_repeated_blocks_inside_articles(spark):
    rare = lambda i: f"<table><tr><td>Figure {i}</table>" if i < 6 else ""
    rows = [(i, f"http://a.example/{i}", f"<article><p>Own text {i}</p><div class=box>Read our other offers</div>{rare(i)}</article>") for i in range(200)]
    rows += [(200 + i, "http://a.example/copy", "<article><div class=single>One page, stored often</div></article>") for i in range(9)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Own text 3\nFigure 3" and got[100] == "Own text 100" and got[204] == "One page, stored often"


def test_class_names_alone_remove_no_text(spark):
    pages = ["<article class='post no-sidebar'><p>One</p><section id=related-work>Two</section><div class=comments>No</div></article>",
             "<div class='sidebar'><main>Three</main></div>", "<div class='content has-sidebar'>Four</div><div class=sidebar>No</div>"]
    rows = [(i, None, page) for i, page in enumerate(pages)]
    rows += [(10 + i, f"http://a.example/{i}", f"<article id=post-{i}><p>Own {i}</p><div class=search>How to search, part {i}</div><div class=site-notice>Same</div></article>") for i in range(9)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (0, 1, 2, 13)] == ["One\nTwo", "Three", "Four", "Own 3\nHow to search, part 3"]


def test_quality_model(spark, odd, empty):
    good = [(i, made_text(i, 80) + ".") for i in range(200)]
    bad = [(1000 + i, made_text(i, 80).upper().replace(" ", "!! ")) for i in range(100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in (good + bad)[::2]], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, labels)
    scored = quality_classifier.score_quality(docs, model).toPandas()
    assert ((scored.score >= 0.7) == (scored.doc_id < 1000)).mean() > 0.97
    assert quality_classifier.score_quality(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert quality_classifier.fit_quality(empty, labels) is None


def test_few_labels_among_many_documents(spark):
    good = [(i, made_text(i, 80) + ".") for i in range(2000)]
    bad = [(5000 + i, made_text(i, 80).upper().replace(" ", "!! ")) for i in range(1000)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(12)] + [(5000 + i, 0) for i in range(6)] + [(9999, 0)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, labels, sample_rows=150)
    assert model.prior == 12 / 18
    scored = quality_classifier.score_quality(docs, model).toPandas()
    assert ((scored.score >= 0.5) == (scored.doc_id < 5000)).mean() > 0.97


def test_an_article_at_several_addresses_stays_whole(spark):
    """Made-up site: one article under nine addresses with other menus, and others that share a heading and an advert."""
    page = lambda menu, body: f"<body><nav>{menu}</nav><div>Menu {menu}</div><article><h1>On {body}</h1><h2 class=sub>Summary</h2><p>Text of {body}.</p><div class=box><p>Buy now</p></div></article></body>"
    rows = [(i, f"http://a.example/{i}", page(f"m{i}", "one")) for i in range(9)] + [(i, f"http://b.example/{i}", page("m", f"no {i}")) for i in range(9, 20)]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(9)} == {"On one\nSummary\nText of one.\nBuy now"}
    assert all(found[i] == f"On no {i}\nSummary\nText of no {i}." for i in range(9, 20))


def test_letters_beyond_the_basic_plane():
    points = np.array([ord(c) for c in "\U0001E900\U0001D400\U0001F600\U00020000\U00010330"], np.uint32)
    assert (language_id._classify(points) > 0).tolist() == [True, True, False, True, True]


def test_corpus_without_languages_is_kept(spark, odd):
    assert language_id.keep_identified(odd, None).count() == len(ODD)


def test_ids_of_a_text_with_an_end_mark():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    encoder, whole = packing.encoding(packing.read_ranks(packing.default_ranks())), tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    text = "One text. <|endoftext|>\n Another <|endoftext|>"
    assert encoder.encode(text, allowed_special="all") == whole.encode(text, add_special_tokens=False).ids


def test_ids_of_text_columns_equal_those_of_single_texts():
    ranks = packing.read_ranks(packing.default_ranks())
    pick = random.Random(12)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\u3000", "\u2003", "\x85", "\x1c", "a", "the", "'s", "12", "\u00e9", "\u6f22\u5b57", "!", "<|endoftext|>", "<|end", "\U0001F600"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(3000)] + [None, ""]  # made up for this test
    whole, found = packing.encoding(ranks), list(token_ids.TextEncoder(ranks).encode(pa.array(texts)))
    assert [ids.tolist() for ids in found] == [whole.encode(text or "", allowed_special="all") for text in texts]


def test_each_different_word_is_encoded_once():
    ranks = packing.read_ranks(packing.default_ranks())
    encoder, seen = token_ids.TextEncoder(ranks), []
    inner = encoder.encoder

    class Spy:
        def encode_to_numpy(self, text, **options):
            seen.append(text)
            return inner.encode_to_numpy(text, **options)

    encoder.encoder = Spy()
    assert len(list(encoder.encode(pa.array(["one two" + " two" * 500] * 20)))) == 20
    assert [text.split(token_ids.END_MARK) for text in seen] == [["one", " two"]]


def test_packing_of_a_long_run_of_blanks(spark):
    blank = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert packing.pack(blank, packing.default_ranks()).groupBy().sum("length").first()[0] > 3
