"""Corpus operators against plain Python versions, on small rows made up for the tests."""

import itertools
import os
import re
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starflow.llm import bpe, language, licences, mainhtml, mixing, neardup, phrases, quality, toxicity, urlfilter
from starflow.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy int, _x int"
WORDS = "river stone light garden winter bridge silver morning quiet harbour lantern meadow copper island thunder".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n) + rng.integers(0, 30, n).astype(str).astype(object))


def rows(texts):
    return [(i, t, "en", "a" if i % 3 else None, len(t or ""), "kept", 7, 1) for i, t in enumerate(texts)]


#: Made-up odd texts: null, empty, blank, symbols only, very long, astral letters.
ODD = [None, "", " \n\t ", "%%% ***", "x", "word " * 20_000, "日本語 😀 text", "a\x00b", prose(1, 60), prose(1, 60)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(rows(ODD) + [(None, "no id", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(8, 1, 0), (9, 1, 1), (99, 0, 1), (4, None, None)], "doc_id long, quality int, toxic int")


def test_filters_and_mixing_take_odd_and_empty_tables(spark, odd, labels):
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        for out in (quality.keep_good(docs, labels), toxicity.keep_civil(docs, labels),
                    neardup.keep_one_per_class(docs), quality.keep_good(docs, labels.limit(0))):
            assert out.columns == docs.columns and out.count() <= n
        mixing.mix(docs.drop("copy")).count()
        assert licences.scan_licences(docs).count() == n
        assert language.identify_languages(docs.drop("score"), docs).count() == n
        assert phrases.add_fingerprints(docs).count() == n


def test_measures_equal_a_plain_count(spark):
    line = prose(2, 12)
    texts = [*ODD[:5], *ODD[6:], f"{line}\n{line}\n\n{line} ", "a b c d e f g h " * 3, "A! b# c$ " * 9]
    got = {r.doc_id: r for r in quality.measure(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[p:p + 8]) for p in range(len(words) - 7)]
        repeated = {q for p, w in enumerate(windows) if windows.count(w) > 1 for q in range(p, p + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(k, n) for n in (5, 30, 400) for k in (0, 1, 3, n // 50)]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality.binomial_tail(F.col("k"), F.col("n"), 0.1))
    for r in df.collect():
        want = sum(comb(r.n, i) * 0.1 ** i * 0.9 ** (r.n - i) for i in range(r.k + 1)) if r.k < r.n * 0.1 else 1.0
        assert r.p == pytest.approx(want, rel=1e-9)


def test_learned_cutoffs_reject_few_good_documents(spark):
    noisy = [" ".join(w + "%%%" for w in prose(i, 40).split()) for i in range(40)]
    docs = spark.createDataFrame(rows([prose(i, 40) for i in range(900)] + noisy), SCHEMA)
    known = docs.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.keep_good(docs, known).collect()}
    assert len([i for i in range(900) if i in kept]) >= 855 and not kept & set(range(900, 940))


def test_toxicity_finds_new_compounds_of_a_known_insult(spark):
    # "grobnik" is an insult made up for this test.
    insult = lambda i: f"{prose(i, 30)} grobnik{'abcdefghij'[i % 10]}{'uvw'[i % 3]} {prose(i + 1, 30)}"
    docs = spark.createDataFrame(rows([insult(i) if i % 4 == 0 else prose(i, 60) for i in range(400)] + ["a grobnikzz here", "a garden here"]), SCHEMA)
    known = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.drop("score"), known).collect()}
    assert got[400] > 0.5 > 0.3 > got[401]


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(i, 80) for i in range(30)]
    edited = [" ".join(w if j != k else "changed" for j, w in enumerate(t.split())) for t in base[:10] for k in (3, 40, 77)]
    texts = [*base, *edited, *base[:5], "", None, "one two", "one two"]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else {()} for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(root[:], 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs).collect()} == dict(enumerate(root))
    assert sorted(r.doc_id for r in neardup.keep_one_per_class(docs.union(docs)).collect()) == sorted(set(root))


def test_different_texts_without_or_with_equal_ids_are_all_kept(spark):
    texts = [(None, prose(i, 40)) for i in range(5)] + [(3, prose(i, 40)) for i in range(5, 8)] + [(None, prose(0, 40)), (9, prose(5, 40))]
    kept = neardup.keep_one_per_class(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(prose(i, 40) for i in range(8))


def test_links_inside_a_hot_boilerplate_group_are_found(spark, monkeypatch):
    # Every text has the same boilerplate; only texts 2k and 2k + 1 also share a part of the rest.
    monkeypatch.setattr(neardup, "BLOCK_BYTES", 200_000)
    boilerplate, n = prose(1, 350), 1200
    texts = [f"{boilerplate} {prose(10_000 + i // 2, 20)} {prose(20_000 + i, 40)}" for i in range(n)]
    found = neardup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.class_id for r in found.collect()}
    assert len(set(got.values())) >= n // 2
    assert sum(got[i] == got[i + 1] for i in range(0, n, 2)) >= 0.99 * n / 2


def test_groups_of_short_texts_are_cut_by_their_number(spark):
    placed = spark.range(5000).selectExpr("id % 2 as key", "id as node", "if(id % 2 = 0, id, 1) as root", "80 as size")
    assert [tuple(r) for r in neardup._several(placed).collect()] == [(0, 3)]    # 2,500 texts of 80 bytes; the other group is one class


def test_signature_agreement_estimates_similarity():
    a, b = np.arange(1000, dtype=np.uint32), np.arange(250, 1250, dtype=np.uint32)
    both = neardup.signatures(np.concatenate([a, b]), np.repeat([0, 1], 1000), 2)
    assert abs((both[0] == both[1]).mean() - 0.6) < 0.15 and neardup.similarity(a, b) == 0.6


def test_components_join_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    assert dict(components(edges).collect()) == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5500, "mid").alias("source"))
    got = {r.source: r.n for r in mixing.mix(docs, power=0.0).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert all(abs(got[s] - 2000) < 250 for s in ("big", "mid", None))
    assert mixing.mix(docs).exceptAll(mixing.mix(docs)).isEmpty()


def test_bpe_equals_the_reference_tokenizer():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    reference = tiktoken.Encoding("own", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    texts = [t or "" for t in ODD] + ["aaaaaaaaaaaaa", "a \n\n  b", "we'll  don't\t\tgo ", "x y", "<|endoftext|>", "é" * 9, "a\x1cb \x1c"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_cascade_is_exact():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    filters = urlfilter.build_cascade(keys[::7], np.delete(keys, slice(None, None, 7)))
    assert np.array_equal(urlfilter.is_listed(filters, keys), np.arange(len(keys)) % 7 == 0)
    assert len(filters) > 1 and not urlfilter.is_listed([], keys).any()


def test_url_verdicts(spark):
    urls = ["http://A.Example.org/es/x?q", "https://example.org/en/12", "http://example.org/en/2", "http://x.com/de/", "http://x.com/de",
            "http://ads.shop.net/", None, "no scheme", "http://x.com#/de/", "http://badexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    names = spark.createDataFrame([("ads",)], "name string")
    for limit in (1 << 20, 0):
        out = urlfilter.judge_urls(pages, urlfilter.SECTION_RULES, names, max_broadcast_bytes=limit).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in out] == [
            ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block"), (None, "allow"),
            (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]
    assert urlfilter.judge_urls(pages.limit(0), urlfilter.SECTION_RULES, names).count() == 0


def plain_phrases(text):
    found, begin = [], 0
    for end in range(1, len(text) + 1):
        if text[begin:end] not in found:
            found.append(text[begin:end])
            begin = end
    return set(found)


def test_fingerprints_of_versions(spark):
    texts = [t and t[:3000] for t in ODD] + ["tail", "the cat sat on the mat and the dog sat on the cat"]
    made = [(t, (t or "")[:len(t or "") * 2 // 3] + "changed at the end", texts[i - 1]) for i, t in enumerate(texts)]
    made += [(t, t, t) for t in texts]
    df = spark.createDataFrame(made, "text string, version string, other string")
    for r in df.select("*", phrases.compared("text", "version", "other").alias("p")).select("*", "p.*").collect():
        assert r.fingerprint == phrases.hexed(phrases.fingerprint(r.text))
        assert r.version_fingerprint == phrases.hexed(phrases.fingerprint(r.version))
        a = plain_phrases(r.text or "")
        for near, text in ((r.near_version, r.version), (r.near_other, r.other)):
            b = plain_phrases(text or "")
            share = len(a & b) / len(a | b) if a | b else 1.0
            # few phrases are compared completely, many by their smallest hashes
            assert near == pytest.approx(share, abs=1e-9 if len(a | b) <= phrases.HASHES else 0.3)
    assert df.limit(0).select(phrases.compared("text", "version", "other")).count() == 0


def test_language_of_held_out_text():
    samples = {"en": "the quick brown fox jumps over the lazy dog and then it runs through the forest " * 9,
               "de": "der schnelle braune fuchs springt über den faulen hund und dann läuft er durch den wald " * 9}
    parser = language.learn(samples)
    texts = ["the dog runs over the fox", "der hund springt durch den wald", "12 !?", None, "über " * 3000]
    assert language.identify(parser, texts)[0] == ["en", "de", "und", "und", "de"]


def test_main_text_uses_the_hosts_container(spark):
    page = lambda body, extra="": f"<head><title>t</title></head><nav>menu</nav><div class='box{len(body)}'>{body}</div><div class=x>{extra}</div><footer>f</footer>"
    html = [page("<h2>A &amp; B</h2><p>one<br>two <span class=ad>buy</span>three<p>" + "long " * 30)] * 3 + [page("<p>short", "other " * 20), None, "", "<p>only"]
    pages = spark.createDataFrame([(i, f"http://h{'' if i < 4 else i}.net/{i}", h, "text") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    got = {r.page_id: r[-1] for r in mainhtml.extract_main_text(pages.drop("text")).collect()}
    assert got[0] == "A & B\n\none two three\n\n" + "long " * 29 + "long"
    assert [got[i] for i in (3, 4, 5, 6)] == ["short", "", "", "only"]


def test_common_markup_does_not_hide_the_article():
    text = "<h2 id='search'>Search</h2><p>The long story."
    for html in (f"<body class='has-sidebar'><article class='post comments-open'>{text}</article>", f"<div class='no-sidebar'>{text}</div>",
                 f"<html><head><title>A</title><meta charset=utf-8><body>{text}", f"<head><title>A</title><script>'<p>'</script>{text}",
                 f"<head><title>A</title></head><div class='site-footer'>About</div><p class=sidebar>More</p><article>{text}</article>"):
        assert mainhtml.main_text(html) == "Search\n\nThe long story."


def test_licences_equal_all_comparisons(spark):
    texts = ["x\nLicensed under the  apache license version 2.0", "Released under the MIT License!", "under the license of nature", None,
             "This work is licensed under the GNU General Public License, version 3.", "licensed " * 500]
    got = {r.doc_id: (r.licences, r.best_line) for r in licences.scan_licences(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    pairs = lambda s: set(itertools.pairwise(re.findall(r"[^\W_]+", s.lower())))
    for i, text in enumerate(texts):
        found = {name for line in (text or "").split("\n")
                 for d, _, name in [max((2 * len(pairs(line) & pairs(s)) / max(1, len(pairs(line)) + len(pairs(s))), -k, name)
                                        for k, (name, s) in enumerate(sorted(licences.STATEMENTS.items())))] if d >= 0.8}
        assert set(got[i][0]) == found
    assert got[0][1] == 2


def test_licences_are_found_beside_other_words_and_across_lines(spark):
    wrapped = lambda text: "\n".join(textwrap.wrap(text, 60))
    texts = {"Copyright 2020 Foo Bar Inc. Released under the MIT License.": ["MIT"],
             "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
             **{f"Some program\n\n{wrapped(text)}\nint main": [name] for name, text in licences.TEXTS.items()}}
    got = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert got == dict(enumerate(texts.values()))
