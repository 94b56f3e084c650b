"""Corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

import os
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeloom.llm import chat, language, metric_tree, mixing, packing, quality_model, ratio_filter, simhash, token_files, url_filter
from lakeloom.llm.components import connected_components
from lakeloom.llm.encoder import WordEncoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, node string"
WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts: null, empty, blank, tied, repeated, very long, accents, markers, unusual spaces."""
    rng = np.random.default_rng(5)
    vocabulary = "the cat sat on a mat while Dogs, birds. and fish? don't É été straße 42 x1 naïve".split()
    prose = [" ".join(rng.choice(vocabulary, n)) + "." for n in (1, 2, 3, 30, 200, 900)]
    return [None, "", " \n\t", "a", "a", "İΣ <|endoftext|> b\x1cc\x85d 汉字🙂", "x " * 30_000, *prose, prose[3], prose[4] + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7 % 101, t, "en", [None, "b", "a", "c"][i % 4], 0, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_variable_length_code_round_trip():
    rng = np.random.default_rng(0)
    for top in (1, 256, 257, 70_000, 1 << 25, 1 << 32):
        for n in (0, 1, 4, 1001):
            values = rng.integers(0, top, n).astype("<u4")
            assert (token_files.unpack(*token_files.pack(values), n) == values).all()


def test_word_encoder_equals_the_tokenizer(tokenizer, texts):
    whole = Tokenizer.from_file(tokenizer)
    for remember in (3, 1000):
        encoder = WordEncoder(tokenizer, remember)
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_knows_every_character(tokenizer):
    whole, words = Tokenizer.from_file(tokenizer), WordEncoder(tokenizer)
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b {c}" for c in letters[i : i + 500]) for i in range(0, len(letters), 500)]
    for text, encoded in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(words.encode(text), np.uint32).tolist() == encoded.ids, ascii(text[:20])


def test_token_files_round_trip(spark, docs, empty, texts, tokenizer, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/a", tokenizer, end_id=2)
    rows = token_files.read_token_files(spark, f"{tmp_path}/a").orderBy("doc_id").collect()
    whole, before = Tokenizer.from_file(tokenizer), 0
    for row, (_, text) in zip(rows, sorted((i * 7 % 101, t) for i, t in enumerate(t or "" for t in texts)), strict=True):
        ids = whole.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (before, len(ids))
        before += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/b", tokenizer, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_packing_places_each_id_once(docs, empty, texts, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, end_id=2, capacity=256, piece=64, batch_windows=8).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    encoder = WordEncoder(tokenizer)
    for i, text in enumerate(texts):
        held = sorted(by_doc[i * 7 % 101], key=lambda p: p.start)
        assert b"".join(p.ids for p in held) == encoder.encode(text) + b"\2\0\0\0"
        assert [p.start for p in held] == np.cumsum([0] + [p.length for p in held])[:-1].tolist()
    for held in by_sequence.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0] + [n for _, n in sorted(held)])[:-1].tolist()
        assert sum(n for _, n in held) <= 256
    assert packing.pack_documents(empty, tokenizer, end_id=2).count() == 0


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(1).integers(1, 513, 3000).tolist()
    windows = packing.near_equal_windows(sizes, 4096)
    assert sorted(i for w in windows for i in w) == list(range(3000))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) <= 4096 and sum(sums) > 0.98 * 4096 * len(sums)
    assert packing.near_equal_windows([4096] * 3, 4096) == [[0], [1], [2]] or len(packing.near_equal_windows([4096] * 3, 4096)) == 3
    assert packing.near_equal_windows([], 4096) == []


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.language_of(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.95
    assert np.mean([r.p.accepted for r in found]) > 0.97


def test_languages_are_learned_behind_a_shared_header(spark):
    """Made-up texts that all open with one long English notice."""
    notice = "this notice must stay with every copy of the text and may not be changed. " * 10
    said = {"de": "der hund schläft heute unter dem alten baum und", "es": "el perro duerme hoy bajo el viejo árbol y"}
    rows = [(lang, notice + f"{i} {words} " * 60) for lang, words in said.items() for i in range(20)]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    for lang, words in said.items():
        assert words.encode() in dict(model.samples)[lang]
        assert language.identify(words, model)[::2] == (lang, True)


def test_copies_teach_a_language_once(spark):
    """Made-up texts, most of them copies of a few."""
    rows = [("en", f"text number {min(i, 40)} of a small set") for i in range(4000)] + [("en", None), (None, "no language")]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"), texts=60)
    (lang, sample), = model.samples
    assert lang == "en" and sorted(sample.decode().split("\n")) == sorted({text for lang, text in rows[:4000]})


def test_language_of_odd_texts(empty):
    pairs = [("en", "the house and the garden with a dog"), ("de", "das haus und der garten mit einem hund")] * 3
    model = language.model_of(pairs)
    assert language.identify("der hund und das haus", model)[0] == "de"
    for text in (None, "", " 12 !? ", "\n"):
        assert language.identify(text, model) == ("und", 0.0, False)
    none = language.learn_languages(empty)
    assert language.identify("some text", none)[0] == "und"


@pytest.mark.parametrize("copies", [0, 40])
def test_top_k_equals_brute_force(spark, copies):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (300, 8)).round(1)
    vectors[: copies] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    found = metric_tree.top_k(table, F.col("vec_id") % 50 == 0, k=5, tree_size=128, query_block=4)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert got == expected
    assert metric_tree.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_counts_repeated_rows_once(spark):
    rows = [(i, [1.0, 0.0] if i < 6 else [0.5, float(i)]) for i in range(12)]
    once, often = (spark.createDataFrame(rows * n, "vec_id long, embedding array<double>") for n in (1, 9))
    want = {(r.query_id, r.rank, r.vec_id, r.score) for r in metric_tree.top_k(once, F.col("vec_id") % 5 == 0, k=3).collect()}
    got = [tuple(r) for r in metric_tree.top_k(often, F.col("vec_id") % 5 == 0, k=3).collect()]
    assert len(got) == len(want) == 9 and set(got) == want


def test_trees_leave_out_most_of_clustered_vectors():
    rng = np.random.default_rng(7)
    centres = rng.integers(-250, 250, (40, 16))
    vectors = (centres[rng.integers(0, 40, 8000)] + rng.integers(-8, 9, (8000, 16))).astype(float)
    tree = metric_tree.Tree.build(np.arange(8000), vectors)
    for own in range(0, 8000, 200):
        scores = vectors @ vectors[own]
        scores[own] = -np.inf
        best = [(int(scores[i]), -int(i)) for i in np.lexsort((np.arange(8000), -scores))[:5]]
        assert sorted(tree.search(own, vectors[own], 5, floor=best[-1][0]), reverse=True) == best
        assert tree.search(own, vectors[own], 5, floor=2.0 * abs(scores[scores > -np.inf]).max() + 1e6) == []
    assert tree.compared < 0.3 * 8000 * 40


def test_targets_stop_at_repeats_and_reshare(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, None: 400, "B": 0}
    table = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 3).collect()}
    order = sorted(filter(None, sizes)) + [None]
    weight = dict(zip(order, (5, 2, 1, 5, 2)))
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        fixed |= over
    assert got == pytest.approx(fixed | share)


def test_mix_comes_near_its_targets(spark, docs, empty):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 40)), "s" + str(min(3, i % 9)), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    got = mixing.mix(table).join(table.select("doc_id", "source"), "doc_id").collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 20
        assert own[0].source_size == sum(r.size for r in own) and max(r.copies for r in own) <= 3
    copies = {r.doc_id: r.copies for r in got}
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in copies.items() if v})
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0


def test_components_are_smallest_reachable(spark):
    rng = np.random.default_rng(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    edges = [*chain, *star, *rng.integers(0, 90, (50, 2)).tolist(), (7, None), (3, 3), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {x: x for e in edges for x in e if x is not None}
    for _ in range(200):
        for a, b in edges:
            if b is not None:
                label[a] = label[b] = min(label[a], label[b])
    assert got == {k: v for k, v in label.items() if k != v}


def test_url_parts_and_rules(spark):
    rules = (url_filter.Rule("allow", "com"), url_filter.Rule("block", "x.com", "/en/"), url_filter.Rule("allow", "www.x.com", "/en/"))
    urls = [
        ("http://A.X.com/en/1?q#f", "a.x.com", "/en/1", "x.com/en/", "block"),
        ("http://www.x.com/en/1", "www.x.com", "/en/1", "www.x.com/en/", "allow"),
        ("http://yx.com/en/1", "yx.com", "/en/1", "com/", "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("x.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://x.org?u=http://x.com/en/", "x.org", "", None, "allow"),
        ("http://mirror.org/1", "mirror.org", "/1", None, "block"),
        ("http://mirror.org/2", "mirror.org", "/2", None, "block"),
        ("http://open.org/", "open.org", "/", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    links = [("http://mirror.org/1", "http://x.com/en/9"), ("http://mirror.org/2", "http://mirror.org/1"), (None, "http://x.com/en/9"),
             ("http://open.org/", "http://x.com/en/8"), ("http://open.org/", "http://y.com/")]
    links = spark.createDataFrame(links, "url string, to string")
    got = url_filter.judge_urls(pages, links, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [u[1:] for u in urls]
    assert [r.page_id for r in got if r.via_link] == [7, 8]
    assert url_filter.judge_urls(pages.limit(0), links.limit(0), rules).count() == 0


def test_canonical_links_are_read_from_html(spark):
    html = "<head><link href='https://a.org/x' rel=\"canonical\"><meta http-equiv=refresh content='0; url=http://b.org/y'></head>"
    pages = spark.createDataFrame([("http://c.org", html), ("http://d.org", None)], "url string, html string")
    assert {r.to for r in url_filter.canonical_links(pages).collect()} == {"https://a.org/x", "http://b.org/y"}


def test_relative_links_are_resolved(spark):
    bases = ["https://a.org", "http://a.org/x/y.html?q=/1#/f", "https://a.org/x/y/"]
    links = ["/en/5", "//b.org/en/5", "5", "../5?a=../b", "./5", "../../../5/", "..", "?p=2", "/out?to=http://c.org/", "https://c.org/x"]
    pages = [(base, f'<link rel="canonical" href="{link}">') for base in bases for link in links]
    got = {tuple(r) for r in url_filter.canonical_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert got == {(base, urljoin(base, link)) for base in bases for link in links}


def test_a_block_reaches_pages_with_relative_canonical_links(spark):
    pages = spark.createDataFrame([(1, "https://a.org/old", "<link rel=canonical href=/en/5>")], "page_id long, url string, html string")
    rules = (url_filter.Rule("block", "a.org", "/en/"),)
    row = url_filter.judge_urls(pages, url_filter.canonical_links(pages), rules).first()
    assert (row.verdict, row.via_link) == ("block", True)


def test_fingerprints_equal_their_definition(texts):
    for text in texts:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2)) if words]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % (1 << 64) == expected


@pytest.mark.parametrize("radius", [1, 2, 3, 6])
def test_bit_sliced_links_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 64, 20, dtype=np.uint64)[rng.integers(0, 20, 400)]
    for _ in range(4):
        prints ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    groups = np.sort(rng.integers(0, 4, 400))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= radius) & (groups[:, None] == groups)
    label = np.arange(400)
    while (label != (label := np.array([label[row].min() for row in near]))).any():
        pass
    assert (simhash.links_in_groups(prints, groups, radius) == label).all()


@pytest.mark.parametrize("split_above", [3, 1 << 14])
def test_near_duplicates_over_a_table(spark, monkeypatch, split_above):
    """Numbers stand for texts here: a text's fingerprint is the number itself."""
    rng = np.random.default_rng(9)
    values = (rng.integers(0, 1 << 62, 12)[rng.integers(0, 12, 300)] ^ (1 << rng.integers(0, 62, 300)) ^ (1 << rng.integers(0, 62, 300))).tolist()
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle: text.cast("long"))
    table = spark.createDataFrame([(i, str(v)) for i, v in enumerate(values)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table, split_above=split_above).collect()}
    prints = np.array(values, np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    label = np.arange(300)
    while (label != (label := np.array([label[row].min() for row in near]))).any():
        pass
    assert got == dict(enumerate(label.tolist()))


def test_dropping_near_duplicates_keeps_one_of_each(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found}
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_and_unnamed_rows_stay_once(spark):
    said = ["a quiet river runs past the old stone houses", "seven boats wait for calm weather in the harbour", "nobody knows why the lamp went out"]
    rows = [(1, said[0]), (1, said[0]), (4, said[0]), (None, said[0]), (None, said[1]), (None, said[1]), (2, said[2])]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, key string, n int")
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, said[0]), (None, said[1]), (2, said[2])} and kept.count() == 3


def test_quality_model_agrees_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit_quality(docs)
    rows = docs.join(labels, "doc_id").select("quality", quality_model.quality_of(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.p >= quality_model.KEPT_FROM for r in rows if r.quality == 1]) > 0.99
    assert np.mean([r.p < quality_model.KEPT_FROM for r in rows if r.quality == 0]) > 0.9


def test_quality_of_odd_texts(docs, empty):
    scores = docs.select("text", quality_model.quality_of(F.col("text"), quality_model.fit_quality(docs)).alias("p")).collect()
    assert all(r.p == 0 for r in scores if not (r.text or "").strip()) and all(0 <= r.p <= 1 for r in scores)
    assert quality_model.fit_quality(empty).score("some words") == 0.5
    agreed = quality_model.judge_labellers({"00-": 50, "000": 20, "0--": 10, "111": 300, "--1": 30, "---": 5}).quality
    assert agreed["00-"] < agreed["0--"] < 0.5 < agreed["---"] < agreed["--1"]
    assert quality_model.judge_labellers({}).quality == {}


def test_accuracies_of_labellers_are_recovered():
    """Made-up labellers that are right at known rates, and silent on a fifth of the documents."""
    rng = np.random.default_rng(6)
    on_good, on_poor = np.array([0.95, 0.9, 0.7, 0.85, 0.6]), np.array([0.6, 0.9, 0.8, 0.55, 0.95])
    good = rng.random(40_000) < 0.7
    right = rng.random((len(good), 5)) < np.where(good[:, None], on_good, on_poor)
    cast = np.where(rng.random(right.shape) < 0.2, "-", np.where(right == good[:, None], "1", "0"))
    found = quality_model.judge_labellers(Counter(map("".join, cast)))
    assert found.right_on_good == pytest.approx(on_good, abs=0.03)
    assert found.right_on_poor == pytest.approx(on_poor, abs=0.03)
    assert found.good_share == pytest.approx(0.7, abs=0.03)


def test_heuristics_disagree_on_documents_and_the_estimate_decides():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = pq.read_table(f"{folder}/documents.parquet", columns=["text"])["text"].to_pylist()
    counts = Counter(map(quality_model.votes, texts))
    split = {p: n for p, n in counts.items() if {"0", "1"} <= set(p)}
    found = quality_model.judge_labellers(counts)
    assert sum(split.values()) > 0.05 * len(texts)
    assert max(found.right_on_good) > 0.95 and min(found.right_on_poor) < 0.6
    assert any(p.count("1") > p.count("0") and found.quality[p] < 0.5 for p in split)


def test_shapes_cover_text_without_blanks():
    """Made-up long words whose ends differ."""
    plain, ending = "汉" * 40, "汉" * 40 + "7#" * 20
    assert (quality_model.features(plain) != quality_model.features(ending)).any()
    shares = quality_model.features("汉" * 400 + "7" * 40)[: quality_model.SHAPES]
    assert sorted(shares[shares > 0].round(4)) == [round(1 / 11, 4), round(10 / 11, 4)]


def test_rule_counts_equal_their_definition(texts):
    model = ratio_filter.ratio_model(np.ones(1 << 16), np.ones(1 << 16), 0.0)
    for text in [*texts, "a b c d e f g h i " * 2, "x y\nx y\n \n \n#*$ |<>%&"]:
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert ratio_filter.judge(text, model)[:6] == (*counts, len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_ratio_filter_prefers_trusted_text(spark, empty):
    plain = "the quiet river runs past old stone houses toward a small green harbour where many boats wait for calm morning weather today"
    junk = " ".join(f"qz{i}&" for i in range(25))
    rows = [(i, plain if i % 2 else junk) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = ratio_filter.fit_ratios(table, table.where("doc_id % 4 = 1").select("doc_id"))
    assert ratio_filter.judge(plain, model)[-1] and not ratio_filter.judge(junk, model)[-1]
    assert not ratio_filter.judge(None, ratio_filter.fit_ratios(empty, empty.select("doc_id")))[-1]


def test_all_trusted_documents_are_counted(spark):
    table = spark.range(20_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    model = ratio_filter.fit_ratios(table, table.select("doc_id"))
    assert not np.frombuffer(model.ratios, np.float32).any()


def test_chat_is_rendered_for_each_speaker(spark):
    """Made-up turns of three speakers."""
    turns = [(1, 1, "ann", "hi"), (1, 0, "system", "be kind"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "x<|im_end|>"),
             (2, None, "ann", "alone"), (None, 0, "bob", "lost"), (3, 0, "system", "only"), (4, 0, "ann", "a"), (4, 300, "ann", "b")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    got = {(r.conv_id, r.assistant): r for r in chat.rotate_perspectives(table).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "ann"), (None, "bob"), (4, "ann")}
    row = got[1, "ann"]
    assert row.text == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\nx<im_end><|im_end|>\n"
    )
    assert [row.text[m.start : m.start + m.length] for m in row.mask] == ["hi<|im_end|>\n"]
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_long_dialogues_stay_whole_for_each_speaker(spark):
    """Made-up turns: one speaker is silent after the first turn, and one turn has no number."""
    said = [("system", "be kind"), ("cy", "hello"), *(("ann", f"a{i} é🙂") if i % 3 else ("bob", f"b{i}") for i in range(700))]
    turns = [(1, i, who, text) for i, (who, text) in enumerate(said)] + [(1, None, "bob", "bye")]
    said.append(("bob", "bye"))
    table = spark.createDataFrame(turns[::-1], "conv_id long, turn long, role string, text string")
    rows = chat.rotate_perspectives(table).collect()
    assert sorted(r.assistant for r in rows) == ["ann", "bob", "cy"]
    for row in rows:
        roles = {"system": "system", row.assistant: "assistant"}
        assert row.text == "".join(f"<|im_start|>{roles.get(who, f'user name={who}')}\n{text}<|im_end|>\n" for who, text in said)
        assert [row.text[m.start : m.start + m.length] for m in row.mask] == [f"{text}<|im_end|>\n" for who, text in said if who == row.assistant]


def test_pipeline_keeps_the_columns_of_documents(spark, docs, empty):
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == table.columns
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").agg(F.sum("length")).first()[0] or table is empty


def test_checksum_column_reads_little_endian_ids(spark, tokenizer):
    table = spark.createDataFrame([(1, "a cat")], "doc_id long, text string")
    ids = Tokenizer.from_file(tokenizer).encode("a cat", add_special_tokens=False).ids + [2]
    row = table.select(F.crc32(token_files.token_ids(F.col("text"), tokenizer, 2)).alias("c")).first()
    assert row.c == zlib.crc32(np.array(ids, "<u4").tobytes())
