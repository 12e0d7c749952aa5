"""Corpus jobs against plain restatements, on small rows with odd ones among them.

All texts, tokens and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsight.llm import balanced_shards, decontaminate, find_secrets, language, main_text, near_duplicates
from shopsight.llm import pack_sequences, similar_vectors, url_rules, web_archive

DOCS = "doc_id long, text string, lang string, size string, component string"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with near copies, repeated and empty rows, missing values and clashing column names."""
    base = words(300, 1)
    texts = [" ".join(base), " ".join(base[:290] + words(10, 2)), " ".join(base[:200] + words(100, 3)), "One", "one",
             "", None, " \n ", "long " * 30_000, "Größe «x» 100", " ".join(words(40, 4)), " ".join(words(40, 4))]
    rows = [(i, t, "en", "s", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None), (None, None, None, None, None)], DOCS)


def components_by_hand(rows, n, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        least[g] += [doc_id] if doc_id is not None else []
    return sorted((str(r[0]), len(s), min(least[g], default=None)) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, n):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates.near_duplicates(docs, words=n).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == components_by_hand(rows, n, 80)
    assert all(r.kept == (r.component_id is None or r.doc_id == r.component_id) for r in got)


def test_every_link_is_found_among_many_documents(spark, odd_dir, monkeypatch):
    """Near and exact copies of a thousand documents, in blocks of one size and of a few members."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    want = components_by_hand([(r.doc_id, r.text) for r in docs.collect()], 2, 80)
    for members in (near_duplicates.BLOCK_MEMBERS, 3):
        monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
        got = near_duplicates.near_duplicates(docs, words=2).collect()
        assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want


def test_links_beyond_the_hub_are_found():
    """Copies that link only with a rare neighbour are joined by the block comparison."""
    import pandas as pd
    block = pd.DataFrame({"node": [1, 2, 3, 4], "component": [1, 1, 3, 4], "shingles": [
        np.arange(10), np.arange(2, 12), np.arange(3, 13), np.arange(50, 60)]})
    links = near_duplicates._block_links(0.8)(block)
    assert {tuple(sorted(x)) for x in links.to_numpy().tolist()} == {(2, 3)}


def test_decontamination_equals_window_search(spark, docs):
    long_item = words(30, 1)
    items = spark.createDataFrame([(1, "- ".join(long_item)), (2, "ONE!"), (3, None), (4, "..."), (None, "größe «X» 100"),
                                   (1, "- ".join(long_item))], "item_id long, text string")
    got = {(r.doc_id, r.text): r for r in decontaminate.mark_passages(docs, items).collect()}
    base = got[0, " ".join(words(300, 1))]
    assert (base.n_words, len(base.hits), list(base["items"])) == (300, 30, ["1"])
    assert list(got[3, "One"]["items"]) == ["2"] and list(got[3, "One"].hits) == [0]
    assert len(got[9, "Größe «x» 100"].hits) == 3 and got[9, "Größe «x» 100"]["items"] == []
    assert got[6, None].n_words == 0 and got[6, None].hits is None
    assert got[8, "long " * 30_000].n_words == 30_000


def test_a_benchmark_in_parts_is_matched_one_index_at_a_time(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(words(300, 1)[20 * i:20 * i + 20])) for i in range(12)],
                                  "item_id long, text string")
    whole = sorted(map(str, decontaminate.mark_passages(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 1000)
    parts = decontaminate.mark_passages(docs, items)
    assert parts._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(map(str, parts.collect())) == whole


@pytest.mark.parametrize("length", [12, 13, 14, 40])
def test_a_shared_passage_of_thirteen_words_is_never_missed(length):
    index = decontaminate.Index()
    index.add("a", " ".join(words(60, 5)))
    for start in range(0, 60 - length):
        text = " ".join(words(25, start + 100) + words(60, 5)[start:start + length] + words(25, start + 200)).encode()
        found = decontaminate.words_of(np.frombuffer(text, np.uint8), np.array([0, len(text)]), decontaminate.WORD_BYTES)
        spans = {(a, b) for _, _, a, b in decontaminate._matches(index, found)}
        assert spans == ({(25, 25 + length)} if length >= 13 else set())


def test_secrets():
    key = "AKIA" + "A1" * 8                                 # invented
    token = "ghp_" + (body := "a1B2c3D4e5" * 3)              # invented, with a right checksum below
    text = f"é PassWord = 'hunter22' token:abc {key} x{'0a' * 12}g api_key=\"{key}\" {token}{find_secrets.checksum(body)}"
    spans = find_secrets.secret_spans(text)
    found = [(kind, text[a:b]) for a, b, kind in spans]
    assert found == [("assign", "PassWord = 'hunter22"), ("access", key), ("hex", "0a" * 12), ("assign", f'api_key="{key}'),
                     ("access", key), ("checked", token + find_secrets.checksum(body))]
    assert find_secrets.secret_spans(f"{token}000000") == [] and find_secrets.secret_spans("") == []
    assert find_secrets.redacted(text, spans) == "é [assign]' token:abc [access] x[hex]g [assign]\" [checked]"
    rng = np.random.default_rng(3)
    for _ in range(300):  # runs of every length at every place
        text = "".join(rng.choice(list("0f z"), 120, p=[.48, .48, .02, .02]))
        want = [m.span() for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
        assert [s[:2] for s in find_secrets.secret_spans(text)] == want


def test_packing_round_trip(spark, docs):
    got = pack_sequences.pack_sequences(docs, pack_sequences.ranks_file(), capacity=64).collect()
    rows, pieces, sequences = docs.select("doc_id", "text").collect(), defaultdict(list), defaultdict(list)
    tokenizer = Tokenizer.from_file(pack_sequences.ranks_file().replace(".tiktoken", ".json"))
    for r in got:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None and r.doc_id != 0:
            pieces[r.doc_id].append((r.start, r.ids))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    for doc_id, text in rows:
        if doc_id:
            ids = [x for _, own in sorted(pieces[doc_id]) for x in own]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_plans_place_every_piece_and_beat_best_fit():
    counts = [0] * 11
    for length, n in {6: 2, 4: 1, 3: 4, 2: 1}.items():
        counts[length] = n
    plan = pack_sequences.plan_packing(counts, 10)
    assert all(sum(filling) <= 10 for _, filling in plan)
    for length in range(1, 11):
        assert sum(times * filling.count(length) for times, filling in plan) == counts[length]
    assert pack_sequences.sequences(plan) <= pack_sequences.sequences(pack_sequences.best_fit(counts, 10))
    assert pack_sequences.plan_packing([0] * 11, 10) == []


def least_sequences(lengths, capacity):
    """The fewest sequences, by trying every place for every piece."""
    best = [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_small_packings_are_the_best_possible():
    rng = np.random.default_rng(8)
    for _ in range(300):
        lengths = sorted(rng.integers(1, 21, rng.integers(1, 11)).tolist(), reverse=True)
        plan = pack_sequences.plan_packing(np.bincount(lengths, minlength=21).tolist(), 20)
        assert pack_sequences.sequences(plan) == least_sequences(lengths, 20)
        assert sorted((x for n, filling in plan for x in filling * n), reverse=True) == lengths


@pytest.mark.parametrize("step", [1, 3, 7, 31])
def test_a_search_among_useless_fillings_ends(step):
    """Many lengths of which hardly any fill a sequence: each look for fillings stops after its tries."""
    counts = [0] * 1025
    for length in range(2, 1025, step):
        counts[length] = 1 + length % 3
    tried = []

    class Counts(list):
        def __getitem__(self, length):
            tried.append(length)
            return super().__getitem__(length)

    first = list(zip(range(200), pack_sequences.fillings(Counts(counts), 1024)))
    assert first and len(tried) < 500_000
    assert pack_sequences.sequences(pack_sequences.plan_packing([0] * 1025, 1024)) == 0


def test_the_search_for_a_packing_reaches_the_last_of_many_lengths(monkeypatch):
    left, search = [], pack_sequences.fillings
    monkeypatch.setattr(pack_sequences, "fillings", lambda counts, size: left.append(sum(counts)) or search(counts, size))
    plan = pack_sequences.plan_packing([0] * 2501 + [1] * 2500, 5001)
    assert pack_sequences.sequences(plan) == 2500 and min(left) < 10


def test_url_rules(spark):
    cases = [("http://a.ORG/x?y", "allow", "org/"), ("https://www.example.org/es/1", "block", "example.org/es/"),
             ("https://example.org/en/12", "block", "example.org/en/1"), ("http://notexample.org/es/", "allow", "org/"),
             ("http://a.com/de/#z", "block", "com/de/"), ("http://a.com/de", "allow", None), ("", "allow", None),
             (None, "allow", None), ("org/", "allow", None), ("http://org", "allow", None)]
    pages = spark.createDataFrame([(i, u, "x") for i, (u, _, _) in enumerate(cases)], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, url_rules.SITE_RULES).orderBy("page_id").collect()
    assert [(r.url, r.verdict, r.rule) for r in got] == cases
    assert (got[0].host, got[0].path) == ("a.org", "/x")


def test_rules_in_several_tries_judge_as_in_one(spark, monkeypatch):
    rules = [("a.org", "/x", "allow"), ("a.org", "/x", "block"), ("b.org", "/", "block"), ("B.org", "/", "allow"),
             ("www.c.org", "/", "allow"), ("c.org", "/page", "block"), ("d.org", "/page", "block"), ("www.d.org", "/", "allow"),
             ("org", "/", "block")]
    cases = [("http://a.org/x", "block", "a.org/x"), ("http://b.org/", "block", "b.org/"), ("http://e.org/", "block", "org/"),
             ("http://www.c.org/page", "allow", "www.c.org/"), ("http://www.d.org/page", "allow", "www.d.org/")]
    pages = spark.createDataFrame([(url,) for url, _, _ in cases], "url string").coalesce(1)
    for size in (100, 2, 1):
        monkeypatch.setattr(url_rules, "TRIE_RULES", size)
        assert [(r.url, r.verdict, r.rule) for r in url_rules.judge_urls(pages, rules).collect()] == cases


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.lang for r in docs.collect()}
    got = [r for r in language.run_language_id(spark, sf001).collect() if r.held_out]
    assert sum(labels[r.doc_id] == r.lang_pred for r in got) > 0.97 * len(got) > 0


def test_signs_are_no_letters():
    assert language.words_of("\u00b2 \u00bd \u2460 5 _") == []
    assert language.words_of("10 m\u00b2 \u00c9t\u00e9") == ["m\u00b2", "\u00e9t\u00e9"]


def test_language_sums_all_segmentations():
    model = language.Model(["x", "y"], ["a", "ab", "b"], np.array([[0.5, 0.1], [0.1, 0.2], [0.2, 0.3], [0.01, 0.02]]))
    assert model.probabilities(["ab", "bca"]) == pytest.approx(np.array([[0.5 * 0.2 + 0.1, 0.1 * 0.3 + 0.2], [0.001, 0.0006]]))
    counts = np.zeros((4, 2))
    model.add_expected(counts, ["ab", "c"], np.array([0, 1]), np.array([2, 3]))
    assert counts == pytest.approx(np.array([[1, 0], [1, 0], [1, 0], [0, 3]]))
    assert list(model.predict([None, "12 !", ""])) == [(language.UNDETERMINED, 0.0)] * 3


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), rng.normal(size=6).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [rows[3], (900, None), (901, [float("nan")] * 6), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in similar_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i is not None and i < 900}
    want = set()
    for q in range(0, 460, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want


def test_an_id_with_several_vectors_takes_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, float(i)]) for i in range(100)] + [(2, [8.0, float(i)]) for i in range(70)]
    rows += [(i, [float(8 - i), 0.0]) for i in range(3, 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for k, want in ((3, [1, 2, 3]), (5, [1, 2, 3, 4, 5]), (9, [1, 2, 3, 4, 5, 6])):
        got = similar_vectors.nearest_vectors(vectors, vectors.where("vec_id = 0"), k).orderBy("rank").collect()
        assert [r.vec_id for r in got] == want and [r.score for r in got[:3]] == [9 << 16, 8 << 16, 5 << 16]


def test_shards_are_even_and_keep_copies_together(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 90) if i % 3 else "copy of a text") for i in range(3000)]
                                 + [(None, None), (5, "a"), (5, "a")], "doc_id long, text string")
    got = balanced_shards.balanced_shards(docs, 10).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3003 and len(sizes) == 10 and sizes.max() - sizes.min() < 250
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    plan = balanced_shards.balanced_shards(docs, 10)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_archives_round_trip_in_segments(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "SEGMENT_BYTES", 50)
    monkeypatch.setattr(web_archive, "CHUNK_BYTES", 7)
    rows = [(1, "http://a", "Grüße\r\n\r\nWARC/1.1\r\n" * 9), (2, "http://b", "short"), (3, None, "short"), (4, "http://c", None),
            (5, "http://d", ""), (None, "http://e", "no id")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = {r.record_id.split(":")[2]: r for r in web_archive.read_archives(spark, f"{scratch}/w").collect()}
    assert bytes(got["1"].payload).decode() == rows[0][2] and bytes(got[""].payload) == b"no id"
    assert (got["2"].type, got["2"].refers_to, got["2"].payload_bytes) == ("revisit", "<urn:page:3>", 5)
    assert (got["4"].type, got["5"].type, got["5"].payload_bytes) == ("revisit", "response", 0)
    digest = base64.b32encode(hashlib.sha1(b"short").digest()).decode()
    assert got["3"].digest == got["2"].digest == f"sha1:{digest}"
    assert len({r.record_id for r in got.values()}) == 6


def test_main_text(spark):
    pages = spark.createDataFrame([(1, """<html><body><header><p>Slogan</p></header><nav><a href="/">Home</a></nav>
        <main><h1>A &amp; B</h1><p>First <b>bold</b>  text,<br>next line.<p>Second.</main><aside><p>Other things.</p></aside>
        <div class="comments"><p>Nice one!</p></div><script>if (a < b) "</p>"</script><footer>Imprint</footer></body></html>"""),
        (2, None), (3, ""), (4, "<nav><a href='x'>only a menu</a></nav>"), (5, "<p" * 5000)], "page_id long, html string")
    model = main_text.train(main_text.labelled_pages(spark))
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    assert got == {1: "A & B\nFirst bold text, next line.\nSecond.", 2: "", 3: "", 4: "", 5: ""}


def test_main_text_without_a_named_frame(spark):
    """Pages made up for the test, whose article has no telling name or no frame at all."""
    first = "The council decided on Monday to rebuild the old bridge over the river, after years of talks."
    second = "Work starts in spring and will take about two years, said the mayor."
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
    talk = '<div class="comments"><h3>Comments</h3><div class="comment"><p>Great news for all of us!</p></div></div>'
    article = f"<h1>Bridge</h1><p>{first}</p>%s<p>{second}</p>"
    pages = {
        1: f"{menu}<div class=xq>{article % '<ul><li>One</li><li>Two</li></ul>'}{talk}</div><footer>Imprint</footer>",
        2: f"{menu}{article % ''}<footer>Imprint</footer>",
        3: f"{menu}<article>{article % '<div class=advert><p>Buy our shoes!</p></div>'}</article>",
        4: first}
    model = main_text.train(main_text.labelled_pages(spark))
    got = {i: model.extract(html).split("\n") for i, html in pages.items()}
    assert got == {1: ["Bridge", first, "One", "Two", second], 2: ["Bridge", first, second],
                   3: ["Bridge", first, second], 4: [first]}


def test_a_stray_quote_does_not_hide_text():
    page = main_text.parse_page("""<a href="/x"">One</a><p>Body.</p><a href="/y"">Two</a><p title='a > b' id = "c>d">More""")
    assert [line for _, line in page.blocks] == ["One", "Body.", "Two", "More"]


def test_an_icon_that_closes_itself_does_not_hide_text():
    icons = """<p>One<svg/><p>Two<SVG class="a>b" width=1 /><svg viewBox='0 0 1 1' /><p>Three"""
    page = main_text.parse_page(icons + "<svg><text>label</text><svg/></svg><p>Four<svg width=1/>drawn</svg><script/>x</script>.")
    assert [line for _, line in page.blocks] == ["One", "Two", "Three", "Four."]


def test_deep_nesting_takes_time_in_proportion():
    """Elements that never end, closing tags of none, and items outside of lists."""
    seconds = []
    for n in (4_000, 40_000):
        html = "<div>" * n + "</section>" * n + "<li>x" * n + "</div>" * (n // 2)
        start = time.process_time()
        page = main_text.parse_page(html)
        seconds.append(time.process_time() - start)
        assert len(page.elements) == 2 * n + 1 and len(page.blocks) == n
    assert seconds[1] < 40 * seconds[0] + 1


def test_messages_give_exact_marginals(spark):
    """Sum-product equals adding up all ways to label a small tree."""
    from itertools import product
    model = main_text.train(main_text.labelled_pages(spark))
    page = main_text.parse_page("<div class=post><p>Text here</p><div class=ad>Buy</div></div><footer>End</footer>")
    own = [model.view(e) for e in page.elements]
    own[0] = (main_text.SMOOTHING / 10, main_text.SMOOTHING / 10, 1.0)
    sums = np.zeros((len(own), 3))
    for kinds in product(range(3), repeat=len(own)):
        weight = np.prod([own[i][k] * (model.steps[kinds[e.parent]][k] if i else 1)
                          for i, (k, e) in enumerate(zip(kinds, page.elements))])
        for i, k in enumerate(kinds):
            sums[i, k] += weight
    got = np.array(model.kinds(page))
    assert got[1:] == pytest.approx((sums / sums.sum(1, keepdims=True))[1:], abs=1e-9)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontaminate.mark_passages(none, items).count() == 0
    assert find_secrets.find_secrets(none).count() == 0
    assert pack_sequences.pack_sequences(none, pack_sequences.ranks_file()).count() == 0
    assert language.identify_language(none, language.train(none, {"a"})).count() == 0
    assert balanced_shards.balanced_shards(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors.nearest_vectors(vectors, vectors).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near duplicates", "decontamination", "secrets", "packing"]
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0.8 * docs.count() < out.where("piece = 0").count() < docs.count()
