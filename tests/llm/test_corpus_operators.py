"""Corpus operators against brute force on small invented rows."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from crimescope.llm import decontamination, embeddings, language, mixing, quality, repeated_text, shingle_join, storage, token_counts, url_rules, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id int, component string"


def documents(spark, texts, **columns):
    """Made-up documents; the last two columns clash with names that operators use."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", [None] * len(texts))[i], None, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def near_texts():
    base = prose(1, 120)
    edited = [" ".join("new" + str(k) if j == 10 * k else w for j, w in enumerate(base.split())) for k in range(1, 6)]
    return [None, "", " \t", "One two", "one TWO", base, *edited, base.upper(), prose(2, 90), prose(2, 90) + " tail", "é ß", "x " * 3000]


def groups(links, ids):
    part = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_shingle_join_matches_all_pairs(spark, shingle, percent):
    texts = near_texts()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    sets = [{tuple(w[i : i + shingle]) for i in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set()) for w in words]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = groups(links, range(len(texts)))
    found = {r.doc_id: r for r in shingle_join.near_duplicates(documents(spark, texts), shingle=shingle, percent=percent).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_shingle_join_finds_groups_of_frequent_shingles(spark):
    """Many near copies: every shared shingle is frequent, edits are not."""
    base = prose(5, 200).split()
    texts = []
    for k in range(60):
        copy = list(base)
        copy[3 * k] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(base[:100]) + " " + prose(100 + k, 100) for k in range(30)]
    found = shingle_join.near_duplicates(documents(spark, texts), shingle=3, percent=90).collect()
    assert {r.component_id for r in found if r.doc_id < 60} == {0}
    assert all(r.component_id == r.doc_id for r in found if r.doc_id >= 60)


def test_shingle_join_links_texts_whose_first_shared_shingle_is_frequent(spark):
    """Two texts of 20 words that differ in one, as far apart as 90 percent
    allows. The first word they share begins many texts; the others come after
    rarer words in long texts, so that few prefixes hold them."""
    shared = " ".join(f"s{k}" for k in range(18))
    texts = [f"common only{k}" for k in range(26)]
    texts += [shared + "".join(f" own{k}x{j}" for j in range(400)) for k in range(40)]
    texts += [f"common {shared} one", f"common {shared} two"]
    sets = [set(t.split()) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    assert links == [(67, 66)]
    found = shingle_join.near_duplicates(documents(spark, texts), shingle=1, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(links, range(len(texts)))


def test_repeats_match_brute_force(spark):
    passage = "A passage of well over fifty bytes, with an é, that several texts hold. "
    texts = [None, "", passage, "short", "x" + passage + "y", prose(3, 60), prose(3, 60)[40:200] + passage * 2, "ab" * 200, "ab" * 90, "é" * 40, passage[:49], "z" * 5000]
    found = {r.doc_id: r for r in repeated_text.remove_repeats(documents(spark, texts), carry=("id",)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = {b for s, w in enumerate(own) if w in seen for b in range(s, s + 50)}
        seen |= set(own)
        kept = bytes(c for b, c in enumerate(data) if b not in gone)
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.kept_sha256, row.id) == (len(data), len(gone), hashlib.sha256(kept).hexdigest(), 7)
        assert len(row.spans) == sum(b - 1 not in gone for b in gone)


def test_decontamination_matches_brute_force(spark):
    long_item, short_item = prose(7, 30), "Only Four Words here"
    items = [("b", long_item), ("a", short_item), ("c", None), (None, prose(8, 12)), ("d", ""), ("b", long_item)]
    texts = [None, "", "before " + long_item.upper() + " after", "x only, four! words HERE y", " ".join(long_item.split()[5:15]), " ".join(long_item.split()[5:14]), prose(8, 12), prose(9, 50)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in range(8)] == [
        (0, 0, []), (0, 0, []), (32, 30, ["b"]), (6, 4, ["a"]), (10, 10, ["b"]), (9, 0, []), (12, 12, []), (50, 0, []),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_decontamination_matches_all_windows(spark, seed):
    """Few different words, so that texts share phrases of every length."""
    r = random.Random(seed)
    phrases = [" ".join(r.choice("abcd") for _ in range(r.randrange(4, 14))) for _ in range(12)]
    text = lambda n: " ".join(r.choice(phrases) if r.random() < 0.5 else r.choice("abcdefgh") for _ in range(n))
    texts, items = [text(r.randrange(12)) for _ in range(60)], [text(r.randrange(1, 5)) for _ in range(25)]
    found = decontamination.contamination(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    for row in found.collect():
        words, hit, names = texts[row.doc_id].split(), set(), set()
        for name, item in enumerate(items):
            own = item.split()
            n = min(len(own), 10)
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_common_phrases_pair_no_texts(spark):
    """Everyone shares five words, but never ten: candidates do not multiply."""
    phrase = "once upon a time there"
    texts = [f"{prose(k, 8)} {phrase} {prose(k + 999, 8)}" for k in range(300)]
    items = spark.createDataFrame([(f"i{k}", f"{prose(k + 5000, 8)} {phrase} {prose(k + 7000, 8)}") for k in range(300)], "item_id string, text string")
    _, spans = decontamination.shared_spans(documents(spark, texts), items)
    assert spans.count() == 0
    plan = spans._jdf.queryExecution().executedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join" in line]
    assert joined and all("key" in line for line in joined)


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + 0.12 * rng.normal(size=16) * (i % 3)).tolist() for i in range(150)]
    labels = [i % 2 for i in range(150)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, vectors[0]]
    rows = [(i, v, l) for i, (v, l) in enumerate(zip(vectors + odd, labels + [0] * 5 + [None], strict=True))]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    expected = groups([(int(a), int(b)) for a, b in np.argwhere(near)], range(150))
    for i in range(150):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, expected[i])
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(150, 156))


def test_mix_meets_targets(spark):
    source = ["a", "a", "b", None, "c", "b", "d", "d"]
    texts = ["w " * 900, "w " * 100, "w " * 50, "w " * 400, None, "", "w " * 700, "w " * 3]
    docs = documents(spark, texts, source=source)
    mix = mixing.mix_sources(docs).collect()
    assert set(mix) == set(mixing.mix_sources(docs.repartition(5)).collect())
    total = sum(r.size for r in mix)
    sizes, weights = {"a": 1000, "b": 50, "c": 0, "d": 703, None: 400}, {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    low, high = 0.0, float(total)
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sizes[s], level * weights[s]) for s in sizes) < total else (low, level)
    for s in sizes:
        rows = [r for r in mix if r.source == s]
        assert rows[0].target == pytest.approx(min(3 * sizes[s], high * weights[s]), abs=1e-3)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2 * mixing.BLOCK_WORDS
        assert all(r.taken <= 3 * r.size for r in rows)


@pytest.mark.parametrize("words", [1, 5])
def test_mix_of_short_documents_meets_targets(spark, words):
    """Most shards hold too few words for a block of their own."""
    n = 1500
    docs = documents(spark, ["w " * words] * n + ["v " * 9000 * words], source=["short"] * n + ["z"])
    mix = mixing.mix_sources(docs).collect()
    for source in ("short", "z"):
        rows = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2 * mixing.BLOCK_WORDS
        assert all(r.taken <= 3 * r.size for r in rows)


def test_url_rules_match_every_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/a/b/", "block"), ("net", "/", "block"), ("net", "/", "allow"), (None, "/", "block")]
    urls = [None, "", "no scheme", "http://", "https://WWW.Example.com/en/x?q", "http://a.example.com/en/a/b/c", "http://www.example.com/en/a/b/", "http://notexample.com/en/", "x://com#/", "http://net/", "http://a.net/?", "http://com./", "http://example.com/EN/"] * 3
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id", "url").collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        m = re.search(r"^.*?://([^/?#]*)([^?#]*)", url or "", re.S)
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, 0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *best[3:])


@pytest.mark.parametrize("chunk", [40, 200])
def test_spliced_token_counts_are_exact(spark, chunk):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "  lead", "a" * 900, "\n \n" * 200, prose(1, 300), "it's 123,456 <|endoftext|> ok " * 30, "Über ñandú 漢字 " * 40, "!?" * 300 + "  x" * 50]
    plain = Tokenizer.from_file(file)
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), file, chunk_chars=chunk).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(plain.encode(text or "", add_special_tokens=False).ids), text
        assert found[i].n_bytes == len((text or "").encode())


def test_languages_on_held_out_texts(spark):
    """Three invented languages with letters of their own."""
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "äöüßmnop"}
    r = random.Random(4)
    text = lambda lang, n: " ".join("".join(r.choice(letters[lang]) for _ in range(r.randint(2, 7))) for _ in range(n))
    langs = [lang for lang in letters for _ in range(30)]
    model = language.train(documents(spark, [text(x, 40) for x in langs], lang=langs), "text", "lang")
    tests = [text(x, 30) for x in langs] + [None, "", "12 34!"]
    found = {r.doc_id: r for r in language.identify(documents(spark, tests), model).collect()}
    assert sum(found[i].lang_pred == x for i, x in enumerate(langs)) >= 0.95 * len(langs)
    assert [(found[i].lang_pred, found[i].score) for i in range(90, 93)] == [("und", 0.0)] * 3
    assert language.train(documents(spark, ["x"]), "text", "lang") is None
    assert language.identify(documents(spark, ["x"]), None).first().lang_pred == "und"


def test_language_sample_takes_few_copies_of_a_text(spark, monkeypatch):
    """Whichever text fills a language, about as many rows as asked for are learned from."""
    sizes = []
    monkeypatch.setattr(language, "fit", lambda shares, languages: sizes.append(len(languages)))
    for k in range(4):
        language.train(documents(spark, [f"copied text {k}"] * 2000, lang=["aa"] * 2000), "text", "lang", 500)
    assert len(sizes) == 4 and all(400 < n < 600 for n in sizes)


def test_codewords_differ_in_half_their_bits():
    for n in (2, 4, 9):
        codes = language.codewords(n)
        distance = [(codes[a] != codes[b]).sum() for a in range(n) for b in range(a)]
        assert min(distance) == max(distance) > 0


def test_quality_on_held_out_texts(spark):
    """Bad texts are good ones with a few shouted passages."""
    text = lambda k: prose(k, 200) + ("" if k % 2 else " BUY!! NOW!!" * 60) + prose(k + 1, 200)
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(80, None)], "doc_id long, quality int")
    model = quality.train(documents(spark, [text(k) for k in range(81)]), labels)
    tests = [text(k + 500) for k in range(60)] + [None, ""]
    found = {r.doc_id: r for r in quality.score(documents(spark, tests), model).collect()}
    assert sum((found[k].score >= 0.5) == bool(k % 2) for k in range(60)) >= 57
    assert found[60].score == found[61].score and 0 <= found[60].score <= 1
    assert quality.keep_good(documents(spark, tests), model, 0.5).columns == documents(spark, []).columns


def test_warc_round_trip(spark, tmp_root):
    page = "<title>A &amp; B</title><script>var x='<p>'</script><p>One<b>two</b><br>three &lt;3<a href='/next'>go</a><!-- no"
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, None), (3, "http://b/", "")], "page_id long, url string, html string")
    responses = warc.responses_from_pages(pages, "page_id", "url", "html")
    records = warc.derivatives(responses, "page_id")
    found = {(r.page_id, r.warc_type): r for r in records.collect()}
    assert len(found) == 6
    text, fields = found[1, "conversion"], found[1, "metadata"]
    assert text.block == "Onetwo\nthree <3go"
    assert "title: A & B\r\n" in fields.block and "outlink: /next\r\n" in fields.block
    assert "source-header-Content-Type: text/html; charset=utf-8\r\n" in fields.block
    assert text.refers_to == fields.refers_to == responses.where("page_id = 1").first().record_id
    assert text.source_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()
    warc.write_warc(records, f"{tmp_root}/warc")
    back = {(r.header, r.block) for r in warc.read_warc(spark, f"{tmp_root}/warc").collect()}
    assert back == {(r.header, r.block) for r in found.values()}


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    results = [
        shingle_join.near_duplicates(none), repeated_text.remove_repeats(none), decontamination.contamination(none, items),
        mixing.mix_sources(none), quality.score(none, quality.train(none, labels)), embeddings.near_duplicates(vectors),
        url_rules.judge_urls(pages, rules, "page_id", "url"), warc.derivatives(warc.responses_from_pages(pages, "page_id", "url", "html"), "page_id"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents(spark, tmp_root):
    """Each stage drops what it should and nothing else."""
    import corpus_pipeline

    good = [prose(k, 300, 5000) for k in range(30)]
    item = prose(900, 40)
    texts = good + ["BUY!! NOW!! " * 80 + prose(k, 5) for k in range(30, 60)] + [good[0], good[1] + " end", prose(70, 50, 5000) + " " + item]
    docs = documents(spark, texts, source=["s"] * len(texts)).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame([(k, int(k < 30)) for k in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_root}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, tmp_root)
    assert sorted(r.doc_id for r in mix.collect()) == list(range(30))
    assert abs(mix.agg(F.sum("taken")).first()[0] - 9000) <= 20


def test_token_counts_by_piece_are_exact():
    """Made-up strings of odd white space, joined signs and special strings."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, "rb") as f:
        tokenizer = token_counts._load("byte_bpe_50k.json", f.read())
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "​", "a", "b's", "'ll", "é", "12", "!", "<|endoftext|>", "́"]
    r = random.Random(3)
    texts = ["", *("".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(20_000))]
    plain = [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_by_piece(tokenizer, texts) == plain


def surroundings(seed: int, count: int):
    """Made-up surroundings of a few anchors: mostly copies with one changed byte."""
    rng = np.random.default_rng(seed)
    stock = rng.integers(97, 99, (6, 84), np.uint8)
    text = stock[rng.integers(0, 6, count)]
    changed = rng.random(count) < 0.8
    text[changed, rng.integers(0, 84, count)[changed]] = 120
    text[:, 34:50] = 100
    prints = np.sort(rng.integers(1, 8, count).astype(np.uint64))
    ids = rng.integers(0, count, count)
    order = np.lexsort((ids, prints))
    return text, prints, ids[order], rng.integers(0, 35, count), rng.integers(16, 51, count)


def repeats_one_by_one(text, prints, ids, before, after):
    result = []
    strings = [
        {c: text[i, c : c + 50].tobytes() for c in range(35) if c >= 34 - before[i] and c + 50 <= 34 + after[i]} for i in range(len(ids))
    ]
    for i, own in enumerate(strings):
        earlier = [strings[j] for j in range(len(ids)) if prints[j] == prints[i] and ids[j] < ids[i]]
        result.append([c for c, string in own.items() if any(x.get(c) == string for x in earlier)])
    return result


def test_sorted_suffixes_find_every_repeat(monkeypatch):
    """Also with hashes that are all equal, when only the bytes can tell."""
    for broken in (False, True):
        if broken:
            monkeypatch.setattr(repeated_text, "powers", lambda base, n: np.zeros(n, np.uint64))
        for seed, count in enumerate([0, 1, 2, 40, 300]):
            rows = surroundings(seed, count)
            first, last = repeated_text._sorted_suffixes(*rows, 50, 34)
            expected = repeats_one_by_one(*rows)
            assert [(a, b) if a <= b else None for a, b in zip(first, last, strict=True)] == [(x[0], x[-1]) if x else None for x in expected]


def test_suffixes_are_sorted_within_their_groups():
    text, prints, *_ = surroundings(5, 500)
    order = repeated_text._suffix_order(text, repeated_text._groups(prints))
    expected = sorted(range(500), key=lambda i: (prints[i], text[i].tobytes()))
    assert order.tolist() == expected


def test_strings_that_only_share_a_hash_are_kept(monkeypatch):
    """With hashes that are all equal, nothing but real repeats goes."""
    text = np.frombuffer((prose(1, 60)[:84] + prose(2, 60)[:84]).encode(), np.uint8).reshape(2, 84)
    side = np.full(2, 34), np.full(2, 50)
    monkeypatch.setattr(repeated_text, "powers", lambda base, n: np.zeros(n, np.uint64))
    first, last = repeated_text._sorted_suffixes(text, np.ones(2, np.uint64), np.array([1, 2]), *side, 50, 34)
    assert (first > last).all()


def test_written_rows_leave_no_shuffle_files(spark):
    """Other tests' files may go meanwhile, so only new ones are counted."""

    def files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        folders = [str(x) for x in blocks.localDirsString()]
        return {f for folder in folders for _, _, names in os.walk(folder) for f in names if f.startswith("shuffle")}

    before = files()
    counted = storage.written(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert {r["count"] for r in counted.collect()} == {100}
    assert spark.conf.get(storage.DELETE_SHUFFLES) == "false"
