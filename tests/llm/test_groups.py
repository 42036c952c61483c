"""Spelling variants, conversation tries and embedding duplicates against brute force, on rows made up for the tests."""

import collections
import itertools
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starflow.llm import embeddup, language, mainhtml, mixing, spelling, storage, turntrie
from starflow.llm.hnsw import Graph


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_spelling_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Few letters and repeated ones, so that words have many neighbours and equal bigrams.
    words = {"".join(rng.choice(list("aabcé"), rng.integers(5, 9))) for _ in range(700)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"}
    counts = {w: int(n) for w, n in zip(sorted(words), rng.integers(3, 60, len(words)))}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == {
        w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in words}
    assert len(got) == len(words)


def test_words_of_odd_texts(spark):
    texts = [None, "", "123 %%", "Straße straße STRAßE", "ÀÉ×÷ "] + ["river " * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, run int")
    words = spelling.count_words(spelling.word_runs(docs))
    assert {r.word: r.n for r in words.collect()} == {"straße": 3, "river": 50_000}
    assert spelling.variant_groups(words.limit(0)).count() == 0


def trie_of(conversations):
    members, ends = collections.defaultdict(list), {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[conv] = tuple(turns)
    children = collections.Counter(k[:-1] for k in members if k)
    out = {}
    for k, convs in members.items():
        inside = [j for j in members if j[:len(k)] == k]
        out[convs[0], len(k)] = (members[k[:-1]][0] if k else None, len(convs), children[k], sum(children[j] == 0 for j in inside),
                                 sum((len(members[j]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", j[-1][1])) for j in inside if j))
    return out, {c: (members[k][0], len(k)) for c, k in ends.items()}


def test_conversation_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(turntrie, "CHUNK", 3)  # so that orders are cut into several chunks
    rng = np.random.default_rng(5)
    talks = {int(c): [(str(rng.choice(["user", "bot"])), str(rng.choice(["a b", "c", ""]))) for _ in range(rng.integers(1, 9))] for c in rng.permutation(300)[:150]}
    talks |= {1000 + i: [("user", "same words")] * 12 for i in range(20)}  # a group of copies
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows = [rows[i] for i in rng.permutation(len(rows))] + [(None, 0, "user", "no conversation", "x")]
    turns = turntrie.turn_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    silent = spark.createDataFrame([(5000,)], "conv_id long")
    nodes, ends = turntrie.prefix_trie(turns, silent)
    want, last = trie_of(talks | {5000: []})
    got = nodes.collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert {r.member: (r.conv_id, r.depth) for r in ends.collect()} == last
    assert turntrie.prefix_trie(turns.limit(0))[0].count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    vectors = [c + rng.normal(size=16) * s for c, s in zip(centres[rng.integers(0, 60, 500)], rng.choice([0.05, 0.3], 500))]
    vectors += [centres[0] + rng.normal(size=16) * 0.02 for _ in range(150)] + [centres[1]] * 40 + [centres[1] * 3]
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 5 == 0)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000, rows[0][1], None), (20_001, rows[0][1], None)]
    want = {r[0]: (0, r[0]) for r in rows}
    for label in (0, 1):
        ids = [r[0] for r in rows[:len(vectors)] if r[2] == label]
        unit = np.array([rows[i][1] for i in ids])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.93
        root = embeddup._join(np.arange(len(ids)), *linked.nonzero())
        want |= {v: (int(linked[i].sum()) - 1, ids[root[i]]) for i, v in enumerate(ids)}
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    for shard_rows in (8192, 100):
        got = {r.vec_id: (r.n_links, r.component_id) for r in embeddup.near_duplicate_vectors(table, shard_rows=shard_rows).collect()}
        assert got == want
    assert embeddup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_graph_search_finds_nearly_all_links():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(1500, 32))
    unit = np.repeat(centres, 3, axis=0) + rng.normal(size=(4500, 32)) * 0.1
    unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True))[rng.permutation(4500)]
    truth = (unit @ unit.T >= 0.93).sum()
    found = [len(a) for a, _ in itertools.islice(embeddup.near_vectors(Graph(unit), unit, unit, 0.93), 9)]
    assert sum(found) >= 0.99 * truth


#: Made-up sentences in seven scripts and languages.
SENTENCES = {
    "zh": "今天天气很好我们一起去公园散步然后吃饭", "ja": "今日はとても天気がいいので公園を散歩してからご飯を食べます", "ko": "오늘은 날씨가 아주 좋아서 공원을 산책하고 밥을 먹습니다",
    "ru": "сегодня очень хорошая погода и мы идём гулять в парк", "el": "σήμερα ο καιρός είναι πολύ καλός και πάμε στο πάρκο",
    "ar": "الطقس جميل جدا اليوم وسنذهب إلى الحديقة", "de": "heute ist das wetter sehr schön und wir gehen in den park"}


def longest_match_phrases(text, sample):
    """A phrase goes on while it occurs in the sample; a letter that never does begins one with what follows it."""
    phrases, begin = 1, 0
    for i in range(len(text)):
        if tuple(text[begin:i + 1]) not in sample:
            phrases, begin = phrases + 1, i if (text[i],) in sample else i + 1
    return phrases


def test_languages_in_different_scripts_and_many_copies(spark):
    parser = language.learn({k: v * 3 for k, v in SENTENCES.items()})
    pieces = {k: v[len(v) // 3:] for k, v in SENTENCES.items()}
    assert dict(zip(pieces, language.identify(parser, list(pieces.values()))[0])) == {k: k for k in pieces}
    for i, name in enumerate(parser.languages):  # phrase counts equal those of a plain longest-match parse
        sample = language._coded(SENTENCES[name] * 3, parser.codes).tolist()
        known = {tuple(sample[a:b]) for a in range(len(sample)) for b in range(a + 1, min(len(sample), a + 60) + 1)}
        for text in pieces.values():
            coded = language._coded(text, parser.codes).tolist()
            rate = language.phrases_per_letter(parser, [text])[0, i] * np.count_nonzero(coded)
            assert rate == pytest.approx(longest_match_phrases(coded, known))
    copies = [("de", SENTENCES["de"])] * 3000 + [("ru", f"{SENTENCES['ru']} {i}") for i in range(50)]
    docs = spark.createDataFrame([(SENTENCES["de"][:30],), (SENTENCES["ru"][5:40],)], "text string")
    got = language.identify_languages(docs, spark.createDataFrame(copies, "lang string, text string")).collect()
    assert [r.lang_pred for r in got] == ["de", "ru"]


def test_large_rates_and_clashing_columns_in_a_mix(spark):
    docs = spark.createDataFrame([(i, "t" * 10, "a", 1, 2, 3) for i in range(200)], "doc_id long, text string, source string, rate int, steps int, copies int")
    sizes = mixing.source_sizes(docs)
    for mean in (0.5, 3.0, 1000.0):
        mixed = mixing.replicate(docs, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes), mean))
        assert mixed.columns == [*docs.columns, "copy"]
        counts = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
        assert sum(counts) / 200 == pytest.approx(mean, abs=5 * (mean / 200) ** 0.5)
        if mean > 100:
            assert np.std(counts) == pytest.approx(mean ** 0.5, rel=0.25)


def test_surroundings_are_left_out_and_articles_stay():
    story = "A long story about rivers and bridges."
    for name in ("comment-section", "comments-area", "related-posts", "sidebar-right", "ad-container", "newsletter-signup"):
        assert mainhtml.main_text(f"<body><article><p>{story}</p><div class='{name}'>leave me out</div></article></body>") == story
    for name in ("has-sidebar", "comments-open", "post"):
        assert mainhtml.main_text(f"<body class='{name}'><div class='{name}'><p>{story}</p></div></body>") == story
    assert mainhtml.main_text(f"<p>{story} <span class=ad>buy <span>now</span> cheap</span> The end.</p>") == f"{story} The end."


def test_long_texts_reach_python_workers_in_small_batches(spark):
    batch = F.pandas_udf(lambda texts: pd.Series([int(texts.str.len().sum())] * len(texts)), "long")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("made up "), 1000).alias("text"))    # 24 MB, invented for this test
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with storage.small_batches(spark):
        assert texts.select(batch("text").alias("size")).agg(F.max("size")).first()[0] < 2 * storage.BATCH_BYTES
    assert spark.conf.get(key) == before
