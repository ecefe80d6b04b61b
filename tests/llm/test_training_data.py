"""Operators for training data on small rows made up for the tests, odd ones among them."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberlake.llm import byte_network, passages, queries
from emberlake.llm.adaptive_quality import judge_quality
from emberlake.llm.bpe_automaton import compile_merges
from emberlake.llm.bpe_text import with_token_ids
from emberlake.llm.byte_network import fit_quality, train, with_quality
from emberlake.llm.components import component_ids
from emberlake.llm.jaccard_join import near_duplicates
from emberlake.llm.mixing import mix_sources
from emberlake.llm.page_text import extract_text, main_text
from emberlake.llm.passages import chains, cut_words, shared_passages, without_passages
from emberlake.llm.token_files import read_token_files, write_token_files
from emberlake.llm.vector_search import top_products
from emberlake.llm.web_archives import arc_records, convert_arc, read_warc
from emberlake.llm.word_ids import WordTokenizer, library_words
from emberlake.session import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, spans int"


def prose(seed: int, n: int) -> str:
    """Invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioustrnl") for _ in range(pick.randint(2, 8))) for _ in range(n))


def changed(text: str, seed: int, n: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(n):
        words[pick.randrange(len(words))] = f"x{pick.randrange(999)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 150)
    near = [changed(base, k, k % 6) for k in range(40)]
    passage = prose(2, 70)
    return [None, "", " \n\t", "Word", "word", "one two three", base, base.upper(), *near, *[f"{prose(50 + k, 60)} {passage} {prose(90 + k, 40)}" for k in range(4)],
            "the " * 300, "### $$$ &&& " * 40, "A" * 5000, prose(7, 9000), "naïve “Straße” <|endoftext|> 文字 á \x1c!", *[prose(200 + k, 40 + k) for k in range(20)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "en", "de"][k % 3], ["s1", "s1", None][k % 3], len(t or ""), "clash", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = {r["id"]: r["component_id"] for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_shared_passages_are_found_and_cut(docs, texts):
    shared = shared_passages(docs)
    rows = shared.collect()
    start = next(k for k, t in enumerate(texts) if t and prose(2, 70) in t)
    hits = {r["doc_id"]: r for r in rows if r["other_id"] == start}
    assert {start + 1, start + 2, start + 3} == set(hits)
    assert all((r["start"], r["n_words"], r["n_equal"]) == (60, 70, 70) for r in hits.values())
    assert not {r["doc_id"] for r in rows} & {k for k, t in enumerate(texts) if not t or len(t.split()) < 50}
    left = {r["doc_id"]: r for r in without_passages(docs, shared).collect()}
    assert left[start]["text"] == texts[start] and left[0]["text"] is None
    assert left[start + 1]["text"] == f"{prose(51, 60)} {prose(91, 40)}" and left[start + 1]["n_chars"] == len(left[start + 1]["text"])
    assert shared_passages(docs.limit(0)).count() == 0


def test_passages_of_a_text_with_many_chains(docs, monkeypatch):
    whole = {tuple(r) for r in shared_passages(docs).collect()}
    monkeypatch.setattr(passages, "_PACK", 1)
    assert whole and {tuple(r) for r in shared_passages(docs).collect()} == whole


def test_passages_with_every_fifth_word_changed_are_found(spark):
    rows = []
    for k in range(60):
        words = prose(3000 + k, 50 + k % 3 * 15).split()
        inner = random.Random(k).sample(range(1, len(words) - 1), len(words) * (5 + k % 4 * 5) // 100)
        other = [f"x{j}" if j in inner else w for j, w in enumerate(words)]
        rows += [(k, f"{prose(4000 + k, 40)} {' '.join(words)} {prose(5000 + k, 40)}"), (100 + k, f"{prose(6000 + k, 30)} {' '.join(other)} {prose(7000 + k, 40)}")]
    found = {(r["doc_id"], r["other_id"]) for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found & {(100 + k, k) for k in range(60)}) >= 57 and all(a == b + 100 for a, b in found)


def test_a_filled_in_part_does_not_hide_the_passage_before_it(spark):
    notice, end = prose(8000, 57), prose(8001, 30)
    docs = spark.createDataFrame([(k, f"{prose(8010 + k, 30)} {notice} {prose(8020 + k, 28)} {end} {prose(8030 + k, 30)}") for k in range(2)], "doc_id long, text string")
    assert {(r["doc_id"], r["start"], r["n_words"], r["n_equal"]) for r in shared_passages(docs).collect()} == {(1, 30, 57, 57)}


def test_every_copy_of_a_passage_in_a_text_is_found(spark):
    notice = prose(8100, 60)
    rows = [(1, f"{prose(8101, 30)} {notice}"), (2, f"{notice} {prose(8102, 40)} {notice} {prose(8103, 20)} {notice}"), (3, "la " * 120), (4, "la " * 400)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["start"], r["n_words"]) for r in found if r["doc_id"] == 2} == {(0, 60), (100, 60), (180, 60)}
    assert {k for r in found if r["doc_id"] == 4 for k in range(r["start"], r["start"] + r["n_words"])} == set(range(400))


def test_a_passage_is_found_though_its_parts_occur_earlier(spark):
    rows = []
    for k in range(20):
        words = prose(8200 + k, 60).split()
        for n, part in enumerate((words[:34], words[26:], words, words)):
            rows.append((100 * n + k, f"{prose(9000 + 100 * n + k, 30)} {' '.join(part)} {prose(9500 + 100 * n + k, 30)}"))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"], r["start"], r["n_words"]) for r in found} == {(300 + k, 200 + k, 30, 60) for k in range(20)}


def test_chains_skip_matches_out_of_order():
    assert chains([0, 10, 20, 30], [100, 110, 5, 130]) == [(0, 30, 100, 130), (20, 20, 5, 5)]
    assert cut_words("  a b\nc d ", [(1, 2)]) == "  a d "


def test_quality_counts_equal_brute_force(docs, texts):
    for r in judge_quality(docs, least=5).collect():
        t = texts[r["doc_id"]] or ""
        w = WORD.findall(t)
        at: dict = {}
        for k in range(len(w) - 4):
            at.setdefault(tuple(w[k : k + 5]), []).append(k)
        again = len({k + j for v in at.values() if len(v) > 1 for k in v for j in range(5)})
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), again)
        assert r["base_failed"] == (len(w) < 10 or 100 * again > 20 * len(w)) and not (r["base_failed"] and r["kept"])
    assert judge_quality(docs.limit(0)).count() == 0


def test_symbols_fail_the_adaptive_limits(spark):
    rows = [(k, prose(k, 60), "en", "s") for k in range(50)] + [(99, " ".join(f"{w}###" for w in prose(99, 60).split()), "en", "s")]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in found.where("NOT kept").collect()] == [99]


def test_ids_equal_the_library_and_files_give_them_back(spark, docs, texts):
    from tokenizers import Tokenizer

    definition = queries.word_tokenizer()
    library = Tokenizer.from_str(definition)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    coded = {r["doc_id"]: r for r in with_token_ids(docs, definition, decode=True).collect()}
    assert [np.frombuffer(coded[k]["ids"], "<u4").tolist() for k in range(len(texts))] == expected
    assert [coded[k]["decoded"] for k in range(len(texts))] == [library.decode(e, skip_special_tokens=False) for e in expected]
    out = fresh_folder(spark, "token-test")
    listed = write_token_files(docs, out, definition, 1)
    read = read_token_files(listed, out).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in read] == [[*e, 1] for e in expected]
    assert [r["start"] for r in read] == [sum(len(e) + 1 for e in expected[:k]) for k in range(len(read))]
    assert [r["doc_id"] for r in read_token_files(listed, out, 5, 9).orderBy("doc_id").collect()] == [5, 6, 7, 8, 9]
    assert read_token_files(write_token_files(docs.limit(0), out, definition, 1), out).count() == 0


def test_every_character_is_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    definition = queries.word_tokenizer()
    library = Tokenizer.from_str(definition)
    every = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}B {c}" for c in every[k : k + 500]) for k in range(0, len(every), 500)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for encode_word in (library_words(definition), compile_merges(definition).word_bytes):
        found = WordTokenizer(definition, encode_word).encode_all(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected


def test_automaton_reads_each_word_as_the_merges_do():
    from tokenizers import Tokenizer

    definition = queries.word_tokenizer()
    automaton, pick = compile_merges(definition), random.Random(3)
    tokenize = Tokenizer.from_str(definition).model.tokenize
    for _ in range(5000):
        word = "".join(pick.choice("aaethhinrsou") for _ in range(pick.randint(1, 30)))
        assert automaton.encode(word) == [t.id for t in tokenize(word)]


def test_mixture_meets_weights_and_passes_on_shortages(spark):
    rows = [(k, ["web", "web", "books"][k % 3], ["a", "b", "c"][k % 3]) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, source string")
    pick = lambda **more: {r["source"]: r["n"] for r in mix_sources(docs, ("kind", "source"), F.lit(10), **more).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert pick(weights={}, total=0.5, max_epochs=1) == {"a": 37, "b": 37, "c": 75}
    assert pick(weights={"source": {"a": 9.0}}, total=0.9, max_epochs=1) == {"a": 100, "b": 70, "c": 100}
    assert pick(weights={"kind": {"books": 2.0}}, total=1.0, max_epochs=4) == {"a": 50, "b": 50, "c": 200}
    assert mix_sources(docs.limit(0), ("kind", "source"), F.lit(10), {}).count() == 0


def test_top_products_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = {k: pick.integers(-60, 60, 12).tolist() for k in range(230)} | {k: [1] * 12 for k in range(230, 260)}
    frame = spark.createDataFrame([*vectors.items(), (900, None), (901, [])], "vec_id long, vector array<long>")
    found = {tuple(r) for r in top_products(frame, frame.where("vec_id % 50 = 0")).collect()}
    expected = set()
    for q in range(0, 260, 50):
        order = sorted((-int(np.dot(vectors[q], v)), k) for k, v in vectors.items() if k != q)
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(order[:5], 1)}
    assert found == expected


def test_network_tells_junk_from_prose(spark):
    rows = [(k, prose(k, 80) if k % 2 else " ".join(f"{w}{'#$&'[k % 3] * 3}" for w in prose(k, 80).split()), k % 2) for k in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = with_quality(docs.withColumn("score", F.lit("clash")), fit_quality(docs, docs.where("doc_id < 120")))
    assert all((r["score"] >= 0.7) == (r["quality"] == 1) for r in scored.where("doc_id >= 120").collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "y" * 200_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in with_quality(odd, fit_quality(docs, docs.limit(0))).collect())


def test_long_texts_score_the_same_in_pieces(monkeypatch):
    net = train([prose(k, 80).encode() if k % 2 else b"#$& " * 99 for k in range(20)], [k % 2 for k in range(20)], epochs=2)
    data = np.frombuffer((prose(1, 900) + " la la la" * 90 + prose(2, 900)).encode(), np.uint8)
    texts = [data[:n] for n in (0, 3, 6, 255, 256, 260, 261, 262, 517, len(data))]
    whole = [net.score(t) for t in texts]
    monkeypatch.setattr(byte_network, "_PIECE", 1)
    assert [net.score(t) for t in texts] == pytest.approx(whole, abs=1e-12)


def test_network_learns_from_the_ends_of_long_texts(spark):
    # Made up: half of the texts turn into symbols after 5,000 good bytes.
    rows = [(k, f"{prose(k, 900)[:5000]} {prose(500 + k, 150) if k % 2 else '#$& ' * 200}", k % 2) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = with_quality(docs, fit_quality(docs, docs.where("doc_id < 90"))).where("doc_id >= 90").collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)


def test_article_text_and_site_templates(spark):
    page = "<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>four<div class='comments'>me too</div></article><footer>f</footer>"
    assert main_text(page) == "A & B one two three four"
    assert main_text("") == main_text("<script>x") == ""
    plain = lambda k: f"<body><div><p>Welcome to our site</p></div><div><p>{prose(k, 20)}</p></div></body>"
    rows = [(k, f"https://a.example/{k}", plain(k), "clash") for k in range(12)] + [(50, None, None, ""), (51, "https://b.example/", plain(51), "")]
    found = {r["id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "id long, url string, html string, text string")).collect()}
    assert found == {k: prose(k, 20) for k in range(12)} | {50: "", 51: f"Welcome to our site {prose(51, 20)}"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<body class="single no-sidebar"><p>Story</p></body>', "Story"),
        ('<div class="main-header">Top</div><div><p>Story here</p></div>', "Story here"),
        ("<article><p title=it's>One</p></article>", "One"),
        ('<p title="x > y">z</p>', "z"),
        ("1 < 2 <b", "1 < 2 <b"),
    ],
)
def test_names_and_broken_tags(page, text):
    assert main_text(page) == text


def test_broken_pages_take_time_in_proportion_to_their_length():
    for part in ('<p title="', "<p title='x ", "<", "<a ", "<!--", "<p =    ", "<div></p>"):
        start = time.monotonic()
        main_text(part * (1_000_000 // len(part)))
        assert time.monotonic() - start < 10


def test_boxes_that_recur_in_articles_are_template_but_quotations_are_not(spark):
    box, quote = "<div><p>Read our letter</p></div>", "<p>So it goes.</p>"
    pages = [(f"http://s.org/{k}", f"<article><p>{prose(k, 20)}</p>{box}{quote}</article>") for k in range(9)]
    pages += [(f"http://t.org/{k}", f"<article><p>{prose(99, 20)}</p>{box}</article>") for k in range(9)]
    found = {r["url"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert found == {f"http://s.org/{k}": f"{prose(k, 20)} So it goes." for k in range(9)} | {f"http://t.org/{k}": f"{prose(99, 20)} Read our letter" for k in range(9)}
    assert extract_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_the_menu_of_a_small_section_is_template(spark):
    menu = "<ul><li>Spring</li><li>Autumn</li></ul>"
    pages = [(f"http://big.org/{'seeds' if k < 9 else 'tools'}/{k}", f"<body>{menu if k < 9 else ''}<p>{prose(k, 12)}</p></body>") for k in range(150)]
    found = {r["url"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert found == {url: prose(k, 12) for k, (url, _) in enumerate(pages)}


def test_archives_of_both_versions_become_warc(spark):
    """Two small legacy archives, made up for the test."""
    same, http = b"s" * 150, b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n"
    names = {"1": b"1 0 T\nURL IP-address Archive-date Content-type Archive-length\n", "2": b"2 0 T\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
    line = {"1": "http://x/{} 1.2.3.4 20010203040506 text/html {}\n", "2": "http://x/{} 1.2.3.4 20010203040506 text/html 200 - - 0 f {}\n"}

    def arc(version: str, bodies: list[bytes]) -> bytes:
        head = b"filedesc://f 0.0.0.0 20010203040506 text/plain %d\n" % len(names[version]) + names[version]
        return head + b"\n" + b"".join(line[version].format(k, len(http + b)).encode() + http + b + b"\n" for k, b in enumerate(bodies))

    files = [("one", arc("1", [same, b"", b"tiny"])), ("two", gzip.compress(arc("2", [b"tiny", same])))]
    out = fresh_folder(spark, "warc-test")
    key = F.when(F.col("path") == "one", 10).otherwise(20) + F.regexp_extract("url", r"(\d+)$", 1).cast("int")
    found = {r["key"]: r for r in read_warc(convert_arc(spark.createDataFrame(files, "path string, content binary"), out, key), out).collect()}
    assert {k: (r["record_type"], r["payload_bytes"]) for k, r in found.items()} == {10: ("response", 150), 11: ("response", 0), 12: ("response", 4), 20: ("response", 4), 21: ("revisit", 150)}
    assert found[21]["refers_to_id"] == found[10]["record_id"] and found[21]["payload_digest"] == hashlib.sha256(same).hexdigest()
    assert found[10]["date"] == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError, match="declared length"):
        list(arc_records(files[0][1][:-20]))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    kept = docs.drop("digest", "spans")
    for name, apply in corpus_pipeline.STAGES:
        after = corpus_pipeline.stage(apply(spark, kept, ""), "stage-test")
        if name != "token ids":
            assert after.columns == kept.columns, name
        assert 0 < after.count() <= kept.count(), name
        assert apply(spark, kept.limit(0), "").count() == 0, name
        kept = after
