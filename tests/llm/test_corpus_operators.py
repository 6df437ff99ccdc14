"""The corpus operators against brute force, on small and odd rows."""

import contextlib
import hashlib
import io
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_toxic
from parcelytics.llm.bpe import ByteBpe, default_vocabulary
from parcelytics.llm.components import connected_components
from parcelytics.llm.encoding import decoded, encode
from parcelytics.llm.exact_duplicates import exact_duplicates
from parcelytics.llm.keeping import keep_decided
from parcelytics.llm.licenses import LICENCES, Template, find_licences, licence_summary
from parcelytics.llm.lineage import settled
from parcelytics.llm.mixing import mix_sources, poisson
from parcelytics.llm.near_duplicates import near_duplicates
from parcelytics.llm.neighbours import nearest_neighbours
from parcelytics.llm.queries import documents, toxic_documents
from parcelytics.llm.sharding import shard_documents
from parcelytics.llm.token_counts import PrefixCounter, characters_within, prefix_token_counts, tokens_of_prefix
from parcelytics.llm.toxicity import draw, draw_labelled, score_toxicity, train
from parcelytics.llm.url_filters import judge_urls

# id and text; the names of the other columns clash with those used inside
SCHEMA = "doc_id long, text string, source string, row string, name string, id int, key string, rate double, hashes int"
SPECIAL = "<|endoftext|>"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, *[None] * 6) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "cat", "don't", "we're", "ähre", "日本語", "12", "!!", SPECIAL, "\n\n", "  ", "\t", "x" * 40]
    base = " ".join(rng.choices(words[:8], k=60))
    near = [" ".join([*base.split()[:k], "other", *base.split()[k + 1:]]) for k in (3, 30, 50)]
    free = ["".join(rng.choices([*words, " "], k=rng.randint(1, 50))) for _ in range(40)]
    return [None, "", " ", "one", "two words", base, base, base.replace(" ", "  "), *near, *free, "long text " * 9000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return table(spark, [*rows, rows[3], (None, "one", "s1")]).cache()  # a repeated row and one without an id


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encode_and_decode(docs, library):
    for words in (10, 5000):
        rows = encode(docs, lexicon_words=words).withColumn("back", decoded()).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
            assert r.back == (r.text or "")


def test_counts_of_every_prefix(docs, library):
    rows = prefix_token_counts(docs.where("length(text) < 2000 OR text IS NULL")).withColumns({
        "ten": tokens_of_prefix("prefix_tokens", 10), "fits": characters_within("prefix_tokens", 5)}).collect()
    for r in rows:
        text = r.text or ""
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert r.prefix_tokens == want
        assert r.ten == (want[min(10, len(want)) - 1] if want else 0)
        assert r.fits == max([0, *(n for n, c in enumerate(want, 1) if c <= 5)])


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    # a fingerprint of few values at first, so that blocks clash and another seed is needed
    def fingerprint(seed, block):
        return F.when(seed == 0, F.xxhash64(block) % 3).otherwise(F.xxhash64(seed, block)) if weak else F.xxhash64(seed, block)

    got = exact_duplicates(docs, block_bytes=16, fingerprint=fingerprint).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "").encode()).hexdigest()].append(r.doc_id)
    assert Counter(r.text_sha256 for r in got) == {k: len(v) for k, v in groups.items()}
    for r in got:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(i for i in group if i is not None), len(group))
    assert Counter(r.text_sha256 for r in got if r.kept) == {k: 1 for k in groups}
    assert keep_decided(docs, exact_duplicates(docs)).count() == len(groups)


def test_neighbouring_tokens():
    bpe = ByteBpe.load(default_vocabulary())
    counter = PrefixCounter(bpe)
    tokens = [t for t in counter.ids if len(t) < 4][::150]
    tokens += [t for t in (b"a" * 2, b" " * 2, b" " * 3, b"-" * 2, b"-" * 4) if t in counter.ids]
    for a in tokens:
        assert counter.place(b"\n\x00" + a)[1][0][1] == counter.ids[a]  # the longest token at the end
        data = [np.frombuffer(a + b, np.uint8) for b in tokens]
        ids, sizes = bpe.merge(np.concatenate(data), np.array([len(d) for d in data]))
        for b, found in zip(tokens, np.split(ids, np.cumsum(sizes)[:-1])):
            apart = [bpe.token_bytes[i] for i in found] == [a, b]
            assert counter.stand_side_by_side(counter.ids[a], counter.ids[b]) == apart


def shingle_set(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 50)) for _ in range(120)]
    rows = []
    for i in range(150):  # a cloud of edited copies at all distances
        words = list(base)
        for _ in range(i % 12):
            words[rng.randrange(len(words))] = f"w{rng.randint(0, 30)}"
        rows.append((i, " ".join(words), "s"))
    rows += [(200, None, "s"), (201, " ", "s"), (202, "Few words", "s"), (203, "few WORDS", "s"), (204, "few", "s"), rows[7]]
    got = near_duplicates(table(spark, rows), shingle_words=3, similarity=0.85).collect()
    sets = {i: shingle_set(t and t.lower(), 3) for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), root[i]) for i in sets}
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(set(root.values()))


def components_by_brute_force(texts, length, percent):
    sets = [shingle_set(t.lower(), length) for t in texts]
    found = [*range(len(sets))]
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(one & sets[b])
            if found[a] != found[b] and 100 * both >= percent * (len(one) + len(sets[b]) - both):
                found = [min(found[a], found[b]) if f in (found[a], found[b]) else f for f in found]
    return found


def test_near_duplicates_among_texts_of_optional_sections(spark, monkeypatch):
    monkeypatch.setattr("parcelytics.llm.near_duplicates.MANY_PAIRS", 1000)
    # like product pages: a common core and some of forty sections, so most pairs just fall short of the limit
    rng = random.Random(8)
    core, sections = ([f"{kind}{i}" for i in range(n)] for kind, n in (("core", 200), ("part", 40)))
    texts, chosen = [], []
    for i in range(400):
        chosen = chosen[1:] if i % 9 == 8 else [s for s in sections if rng.random() < 0.5]
        texts.append(" ".join([*core, *(f"{s} {s}a {s}b" for s in chosen)]))
    want = components_by_brute_force(texts, 3, 85)
    got = near_duplicates(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), shingle_words=3, similarity=0.85)
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == want and len(set(want)) > 20


def test_near_duplicates_settle_before_a_plan_grows_large(spark, monkeypatch):
    shuffles = []

    def recorded(df):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        shuffles.append(plan.getvalue().count("Exchange "))
        return settled(df)

    for module in ("near_duplicates", "components"):
        monkeypatch.setattr(f"parcelytics.llm.{module}.settled", recorded)
    rng = random.Random(1)
    texts = [" ".join(f"w{i if rng.random() > n % 12 / 100 else rng.random()}" for i in range(120)) for n in range(60)]
    want = components_by_brute_force(texts, 3, 85)
    got = near_duplicates(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), shingle_words=3, similarity=0.85)
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == want and len(set(want)) > 1
    assert max(shuffles) <= 20, shuffles


def test_near_duplicates_without_ids(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words), "s"), (None, " ".join([*words[:-1], "other"]), "s"), (1, "another text of a few words", "s")]
    got = near_duplicates(table(spark, rows)).collect()
    assert len(got) == 3 and sum(r.kept for r in got if r.doc_id is None) == 1


def test_connected_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_shards(spark, docs):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 300), "s") for i in range(2000)] + [(i, "same text " * 20, "s") for i in range(2000, 3500)]
    got = shard_documents(table(spark, rows), 4, cell_rows=100).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += len(r.text) + 1
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    whole = shard_documents(docs, 8)
    assert whole.columns == [*docs.columns, "shard", "slot"]
    assert Counter(whole.select(docs.columns).collect()) == Counter(docs.collect())


def test_source_mix(spark, docs):
    draws = spark.range(20000).select(*(poisson(F.lit(m), F.xxhash64("id")).alias(str(m)) for m in (0.3, 5.0, 200.0)))
    for m, column in ((0.3, "0.3"), (5.0, "5.0"), (200.0, "200.0")):
        mean, variance = draws.agg(F.avg(F.col(f"`{column}`")), F.var_samp(F.col(f"`{column}`"))).first()
        assert abs(mean - m) < 0.05 * m and abs(variance - m) < 0.1 * m
    rows = table(spark, [(i, "t" * 9, "big" if i % 10 else None) for i in range(8000)])
    got = Counter(r.source for r in mix_sources(rows, weights={"big": 1.0, None: 3.0, "absent": 5.0}).collect())
    assert abs(got[None] / sum(got.values()) - 0.75) < 0.03
    assert mix_sources(docs).columns == [*docs.columns, "copy"]


def test_licences(spark, docs):
    text = "Foo. All rights reserved; CC BY cc-by.\nReleased, under the MIT License! Licensed under the new Apache License, Version 2.0"
    rows = licence_summary(table(spark, [(1, text, "s"), (2, "cc", "s"), (3, "\u212Acc by", "s")])).orderBy("doc_id").collect()
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (3, 1, 6, "cc-by,reserved")
    assert rows[0].labels == "apache-2.0,cc-by,mit,reserved" and rows[0].score == 1.0
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[2].n_base) == (1, 0, None, 0)
    gap = find_licences(table(spark, [(1, text, "s")]), (Template("apache", "licensed under the apache license version 2 0"),), coverage=0.7)
    assert [(r.start, r.end) for r in gap.collect()] == [(13, 22)]  # one word more than the template
    assert licence_summary(docs).count() == docs.count()


def test_usual_wordings_of_licences(spark):
    # notices made up for the test
    wordings = {
        "Licensed under the MIT License": "mit",
        "Published under the MIT licence": "mit",
        "SPDX-License-Identifier: MIT": "mit",
        "Licensed under CC BY-SA 3.0": "cc-by,cc-by-sa",
        "Shared as CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
        "This work is licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "This work is licensed under the GNU General Public License": "gpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version": "gpl,lgpl-2.1",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License, or (at your option) any later version": "gpl,gpl-2.0",
        "You may use it under version 3 of the GNU Affero General Public License.": "agpl-3.0,gpl",
        "Available under GPLv3": "gpl-3.0",
        "Apache-2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
        "3-Clause BSD": "bsd",
        "Mozilla Public License 1.1": "mpl-1.1",
        "She went home with the general, and the public was granted a licence.": "",
        "She did her thesis under MIT professors.": "",
        "Sold under BSD brand shoes.": "",
        "The park is in the public domain debate.": "",
        "Released under MIT": "mit",
        "The image is in the public domain": "public-domain",
        "Permission to use, copy, modify, and/or distribute this tool for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Altered source versions must be plainly marked as such, and must never be misrepresented as being the original software.": "zlib",
    }
    rows = licence_summary(table(spark, [(i, t, "s") for i, t in enumerate(wordings)])).collect()
    assert {text: r.labels for text, r in zip(wordings, sorted(rows, key=lambda r: r.doc_id))} == wordings
    assert all(set(t.needed.split()) <= set(t.text.split()) for t in LICENCES)


def test_licences_against_every_offset(spark):
    rng = random.Random(4)
    template, words = "a b c a d b e", ["a", "b", "c", "d", "e"]
    parts = template.split()
    texts = [" ".join([*rng.choices(words, k=rng.randint(0, 12)), *(w if rng.random() < 0.9 else "x" for w in parts),
                       *rng.choices(words, k=rng.randint(0, 12))]) for _ in range(300)]
    # made-up templates: one whose words must all stand in a row, one that may lack some but not "e"
    templates = (Template("whole", "a b", exact=True), Template("part", template, needed="e"))
    wanted = set()
    for i, text in enumerate(texts):
        text = text.split()
        wanted |= {(i, "whole", k) for k in range(len(text)) if text[k:k + 2] == ["a", "b"]}
        for offset in range(-len(parts), len(text)):
            held = [p for p in range(len(parts) - 1) if offset + p >= 0 and text[offset + p:offset + p + 2] == parts[p:p + 2]]
            if len(held) >= 0.6 * (len(parts) - 1) and held[-1] == len(parts) - 2:
                wanted.add((i, "part", offset + held[0]))
    found = find_licences(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), templates, drift=0, coverage=0.6)
    assert {(r.id, r.label, r.start) for r in found.collect()} == wanted and len({label for _, label, _ in wanted}) == 2


def test_url_rules(spark):
    urls = ["https://a.example.net/en/x", "http://EXAMPLE.net/fr", "x://notexample.net/en/", "http://org/fr/?q", "b://c.org/fr", None,
            "no host", "s://example.net", "http://a.b.example.net/en/#x", *["https://hot.example.net/en/1"] * 300]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("org", "/fr/", "block"), (None, "/", "block")]
    got = [(r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()]
    allowed = ("example.net/en/", "allow")
    assert got == [allowed, ("net/", "block"), ("net/", "block"), ("org/fr/", "block"), *[(None, "allow")] * 4, allowed, *[allowed] * 300]


def test_nearest_neighbours(spark):
    random_ = np.random.default_rng(0)
    vectors = [*random_.normal(size=(1500, 8)).tolist(), *[[1.0] * 8] * 200, None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0, count=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    data = np.array(vectors[:1700], np.float32).astype(float)
    found = 0
    for q in range(0, 1700, 20):
        scores = (data * data[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1700), -scores)) if i != q][:10]
        assert len(got[q]) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in got[q])
        found += len({i for i, _ in got[q]} & set(order))
    assert len(got) == 85 and found >= 0.9 * 850
    few = nearest_neighbours(rows.where("vec_id < 3"), F.col("vec_id") == 0)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(3)
    rows = []
    for i in range(900):  # mild words made up for the test stand for toxic ones
        words = rng.choices(["river", "stone", "green", "letter", "window"], k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["Blockhead", "NITWIT"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(labelled.where("doc_id < 600"), features=200)
    scored = score_toxicity(labelled.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in scored]) > 0.98
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(docs, model).collect())
    assert 0 < train(labelled.where("toxic = 0")).score(["any"])[0] < 0.5


def test_no_more_rows_are_drawn_than_asked_for(spark):
    copies = [(i, "same text", 0) for i in range(3000)] + [(i, f"text {i}", 1) for i in range(3000, 6000)] + [(1, "same text", 0)] * 2000
    rows = spark.createDataFrame(copies, "id long, text string, label int")
    for most in (50, 400, 1000):
        drawn = draw(rows, most).collect()
        assert 0.5 * most < len(drawn) <= most and len(set(drawn)) == len(drawn)
        assert 0.2 < np.mean([r.label for r in drawn]) < 0.8  # copies are drawn in proportion
        assert set(draw(rows.repartition(7), most).collect()) == set(drawn)
    assert draw(rows, 10 ** 6).count() == 6000


def test_labels_in_a_table_of_their_own_draw_the_same_rows(spark):
    texts = spark.createDataFrame([(i % 900, f"text {i % 1000}") for i in range(2000)] + [(None, "no id")], "id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 1200, 3)] + [(6, 1), (9, 1), (9, 1)], "id long, label int")
    joined = texts.join(labels, "id").select("id", "text", "label")
    for most in (40, 300, 10 ** 6):
        drawn = draw_labelled(texts, labels, most).collect()
        assert len(set(drawn)) == len(drawn) and set(drawn) == set(draw(joined, most).collect())


def test_shuffle_files_go_once_later_steps_do_not_need_them(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    rows, before = settled(spark.range(1000)), files()
    for i in range(12):
        rows = settled(rows.repartition(5 + i, "id"))
    for _ in range(20):
        if files() <= before + 60:  # those of the last steps may stay
            return
        time.sleep(0.5)
        settled(spark.range(5))
    raise AssertionError(f"{files()} files, {before} before")


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_no_document_is_toxic_without_labels_of_both_kinds(spark, tmp_path, labels):
    table(spark, [(1, "some text", "s"), (2, None, "s"), (5, "other text", "s")]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_toxic(spark, documents(spark, str(tmp_path)), str(tmp_path)).count() == 3
    assert {r.predicted for r in toxic_documents(spark, str(tmp_path)).collect()} == {0}


def test_empty_tables(spark):
    none = table(spark, []).repartition(2)
    for operator in (exact_duplicates, near_duplicates, licence_summary, mix_sources, encode, prefix_token_counts,
                     lambda d: shard_documents(d, 4)):
        assert operator(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, F.col("vec_id") == 0).count() == 0
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
