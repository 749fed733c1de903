"""The text operators against plain readings of what they do, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eodspark.llm import (components, decontamination, html_text, licenses, packing, pseudo_likelihood, quality, sharding,
                          simhash, token_files, toxicity)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
with_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


def _texts() -> list[str | None]:
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    plain = [" ".join(draw.choice(words, n)) for n in (60, 80, 100, 400, 5000)]
    near = [plain[2].replace(plain[2].split()[i], "Changed", 1) for i in (3, 50, 90)]
    return [*plain, *near, plain[0], None, "", " \n ", "One", "a  b \n\n c", "Tab\tand é ñ 漢字 <|endoftext|>", "x y z " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "s", 1, 7) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], rows[0], (None, "no id here", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_every_covering_family_hides_three_differing_bits():
    draw = np.random.default_rng(1)
    masks = simhash.covering_masks(3)
    finer = simhash.covering_masks(3, masks[0])
    assert all(mask.bit_count() == 32 for mask in masks) and all(mask.bit_count() == 48 for mask in finer)
    for _ in range(2000):
        differing = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
        assert any(not mask & differing for mask in masks)


@pytest.mark.parametrize("bucket", [512, 3])
def test_near_duplicates_equal_all_pairs(spark, bucket):
    draw = np.random.default_rng(2)
    seeds = draw.integers(0, 2**63, 8)
    prints = sorted({int(s) ^ sum(1 << int(b) for b in draw.choice(20, draw.integers(0, 5))) for s in seeds for _ in range(40)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 3, bucket)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    lowest = {p: p for p in prints}
    while True:
        after = {p: min(lowest[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
        if after == lowest:
            break
        lowest = after
    assert {p: found.get(p, p) for p in prints} == lowest


def test_one_of_each_group_of_near_duplicates_stays(docs, none):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[8] == 0 and found[9] == found[10] == found[11] == 9
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(found.values()) | {None})
    assert simhash.drop_near_duplicates(none).count() == 0


def test_different_texts_with_one_id_or_none_stay(spark):
    draw = np.random.default_rng(12)
    texts = [" ".join(f"w{n}" for n in draw.integers(0, 10_000, 80)) for _ in range(4)]
    rows = [(doc_id, text, "en", "s", 1, 7) for doc_id, text in zip([None, None, 5, 5], texts)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows + rows[:1], DOCS)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_contaminated_words_equal_a_plain_search(spark, docs, none):
    texts = _texts()
    items = [(1, " ".join(texts[3].split()[100:130])), (2, texts[2].upper()), (2, "ONE!"), (3, None), (4, "  "),
             (None, "no id"), (5, " ".join(texts[3].split()[120:133]))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    known: dict = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            known.setdefault(tuple(w[i:i + 13]), set()).add(item)
    want = Counter()
    for row in docs.collect():
        w, hit, of = words(row.text), set(), set()
        for run, ids in known.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    of |= ids
        want[row.doc_id, len(w), len(hit), tuple(sorted(str(i) for i in of - {None}))] += 1
    found = decontamination.contaminated_words(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == want
    assert 2 not in {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert decontamination.contaminated_words(none, bench).count() == 0


def test_quality_counts_and_limits(spark, docs, none):
    for row in quality.judge(docs).select("text", "counts.*", "base_failed", "kept").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or len(repeated) > len(words) / 2)
        assert not (row.base_failed and row.kept)
    assert quality.judge(none).count() == 0
    draw = np.random.default_rng(3)
    many = [(i, " ".join(f"{a}{b}" for a, b in draw.choice(list("abcdefghij"), (80, 2))) + "###" * (60 if i % 20 == 0 else 0),
             "en", "s", 1, 7) for i in range(400)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(many, DOCS)).collect()}
    assert kept == {i for i in range(400) if i % 20}


@with_tokenizer
@pytest.mark.parametrize("bits", [False, True])
def test_token_files_give_the_ids_back(spark, docs, none, tmp_path, bits):
    plain = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(docs, f"file://{tmp_path}/a", TOKENIZER, bits=bits, block_ids=1000)
    found = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/a").collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    assert [r.start for r in found] == [0, *np.cumsum([len(r.ids) // 4 for r in found])[:-1]]
    assert [r.doc_id for r in found][1:] == sorted(r.doc_id for r in found if r.doc_id is not None)
    token_files.write_token_files(none, f"file://{tmp_path}/b", TOKENIZER)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").count() == 0


@with_tokenizer
def test_packing_places_every_token_once(docs, none):
    plain, want = Tokenizer.from_file(TOKENIZER), Counter()
    for r in docs.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            data = np.array(ids[start:end], "<u4").tobytes()
            want[r.doc_id, piece, start, end - start, zlib.crc32(data), data] += 1
    rows = packing.pack_documents(docs, TOKENIZER, capacity=256, group_pieces=40)
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in rows.collect()) == want
    found = packing.pack_documents(docs, TOKENIZER, capacity=256, group_pieces=40, with_ids=False).toPandas()
    for _, of in found.groupby("sequence_id"):
        of = of.sort_values("offset")
        assert of["length"].sum() <= 256 and (of["offset"] == of["length"].cumsum() - of["length"]).all()
    assert len(found.groupby("sequence_id")) <= found["length"].sum() / 256 + 3
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def test_local_search_empties_bins():
    sizes = np.random.default_rng(3).integers(400, 700, 3000)
    first = packing.best_fit(sizes, 2048)
    last = packing.improve(sizes, first, 2048)
    assert np.bincount(last, weights=sizes).max() <= 2048
    assert len(set(last.tolist())) < len(set(first.tolist()))


def test_local_search_ends_only_when_no_exchange_is_left():
    draw = np.random.default_rng(13)
    for _ in range(20):
        sizes = draw.integers(20, 60, 40)
        bins = packing.improve(sizes, packing.best_fit(sizes, 100), 100)
        contents = [sizes[bins == at].tolist() for at in set(bins.tolist())]
        if len(contents) == -(-sizes.sum() // 100):
            continue
        for source in contents:
            for target in contents:
                if target is source or not sum(source) <= sum(target) < 100:
                    continue
                returned = [0, *target, *(a + b for i, a in enumerate(target) for b in target[i + 1:])]
                assert not any(0 < size - back <= 100 - sum(target) for size in source for back in returned)


def test_shards_have_no_gaps_and_grow_into_the_new_one(docs, none):
    found = sharding.assign_shards(docs, "doc_id", 4).toPandas()
    assert all(sorted(of) == list(range(len(of))) for _, of in found.groupby("shard")["slot"])
    assert ((found["shard"] == found["grown_shard"]) | (found["grown_shard"] == 4)).all()
    many = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    assert np.bincount(sharding.jump_hash(many.copy(), 16)).min() > 1000
    assert sharding.assign_shards(none, "doc_id", 4).count() == 0


def test_license_templates_take_optional_wording_only():
    scan = licenses.LicenseScanner({"under the mit license": "mit"}, {"gpl-3": licenses.TEMPLATES["gpl-3"], "x": "by <2> inc {a b |} end"})
    assert scan.scan(b"Released under the MIT License. Under the MIT license!")[:6] == (9, 2, 1, 5, "mit", "mit")
    assert scan.scan(b"This work is licensed under the GNU General Public License, version 3.")[5] == "gpl-3"
    assert scan.scan(b"licensed under the terms of the GNU General Public License v 3")[5] == "gpl-3"
    assert scan.scan(b"licensed under the old GNU General Public License v 3")[5] == ""
    assert [scan.scan(t)[5] for t in (b"by inc end", b"by J Doe inc a b end", b"by J M Doe inc end", b"by inc a end")] == ["x", "x", "", ""]
    assert scan.scan(b"") == (0, 0, None, None, "", "", 0.0)


def test_license_notices_short_names_and_identifiers():
    scan = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES, licenses.IDENTIFIERS)
    labels = {
        "Released under GPLv3.": "gpl-3", "distributed under the GNU GPL v2": "gpl-2", "We discuss the GPLv3 here": "",
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2,mit",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl", "SPDX-License-Identifier: none": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "It is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "lgpl",
        "licensed under the 3-Clause BSD License": "bsd", "released under the terms of the Expat license": "mit",
        "Licensed under the Apache License, Version 2.0": "apache-2"}
    assert {text: scan.scan(text.encode())[5] for text in labels} == labels


def test_hot_keys_join_like_others(spark):
    from eodspark.llm.columns import join_hot_keys

    keys = [0] * 3000 + [1, 1, 2, 3] + [None]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    names = spark.createDataFrame([(k, keys.count(k), f"name {k}") for k in (0, 1, 3)], "k int, n long, name string")
    found = join_hot_keys(rows, names, "k")
    assert found.columns == ["k", "i", "name"]
    assert sorted(map(tuple, found.collect())) == [(k, i, f"name {k}") for i, k in enumerate(keys) if k in (0, 1, 3)]


def test_page_layout():
    page = """<head><title>no</title></head><body>One <b>two</b>\n three<p>Four<br>five<p hidden>no<div style="display: none">no</div>
        <ul><li>a<li>b<ol><li>c</ol></ul><script>"</p>"</script><table><tr><th>Name<th>N<tr><td>x &amp; y<td>10</table>
        <pre>k  e\n  p</pre>end"""
    assert html_text.visible_text(page) == (
        "One two three\n\nFour\nfive\n\n- a\n- b\n  1. c\n\nName   N\nx & y  10\n\nk  e\n  p\n\nend")
    assert html_text.visible_text("") == "" and html_text.visible_text("<div>" * 3000 + "deep") == "deep"


def test_text_after_odd_tags_stays():
    pages = {"<p>İstanbul İzmir</p><script>var a;</script>Hello all<b>end</b>": "İstanbul İzmir\n\nHello allend",
             "<p title=it's>Hello, don't go</p><p>More</p>": "Hello, don't go\n\nMore",
             "<p title=it's>Hello</p>": "Hello", "<p title='a>b' class=x/y>c</p>": "c",
             '<p title="never closed>x</p><p>y</p>': "x\n\ny", "<script>a</scripts>b</SCRIPT >c": "c"}
    assert {page: html_text.visible_text(page) for page in pages} == pages


def test_a_head_left_open_ends_where_content_begins():
    assert html_text.visible_text("<html><head><title>T</title> <!-- c --><meta charset=utf-8><p>Text</p> more") == "Text\n\nmore"
    assert html_text.visible_text("<head><style>p {}</style>\n<template><p>no</p></template>Plain <b>words</b>") == "Plain words"


def test_only_attributes_hide_and_not_words_in_their_values():
    shown = ['title="the hidden costs of rent"', 'class="menu hidden lg:flex"', "data-style='display:none'",
             'style="backface-visibility: hidden"', 'alt="style=\'display:none\'"']
    gone = ["hidden", 'HIDDEN=""', 'class="a" hidden', "style=display:none", 'style="color: red; display : none"']
    assert [html_text.visible_text(f"<div {a}>x</div>") for a in shown + gone] == ["x"] * 5 + [""] * 5


def test_toxicity_on_held_out_texts(spark, none):
    draw = np.random.default_rng(4)
    plain = ["".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(500)]
    toxic = draw.random(1500) < 0.2
    rows = [(i, " ".join([*draw.choice(plain, 60), *(["zwick" + plain[i % 500][:2]] * 3 if bad else [])]), "en", "s", 1, 7)
            for i, bad in enumerate(toxic)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id bigint, toxic int")
    models = toxicity.fit(docs, labels, toxicity.training_part())
    held = toxicity.score(docs, models).where(~toxicity.training_part()).collect()
    assert np.mean([(r.toxicity >= 0.5) == toxic[r.doc_id] for r in held]) > 0.97
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0), toxicity.training_part())).where("toxicity > 0").count() == 0
    assert toxicity.score(none, models).count() == 0


def test_toxicity_learns_when_most_tasks_read_no_labelled_text(spark, tmp_path):
    rows = [(i, f"calm words again {i}" if i % 2 else f"zwick words zwock {i}", "en", "s", 1, 7) for i in range(400)]
    spark.createDataFrame(rows, DOCS).repartitionByRange(8, "doc_id").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id bigint, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs, labels, toxicity.training_part())).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in found)
    assert list(toxicity._gram_counts([])) == []


def test_filters_leave_columns_with_their_own_names_alone(spark):
    draw = np.random.default_rng(14)
    texts = [" ".join(f"w{n}" for n in draw.integers(0, 10_000, 80)) for _ in range(6)]
    own = ["kept", "counts", "base_failed", "toxicity", "_hash", "_text_hash", "_id", "_copy", "component", "lang_"]
    rows = [(i, text, "en", "s", *(f"{name}{i}" for name in own)) for i, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *own])
    bench = spark.createDataFrame([(1, texts[5])], "item_id int, text string")
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, toxic int")
    for found, gone in ((quality.keep_good(docs), []), (toxicity.drop_toxic(docs, docs, labels), []),
                        (simhash.drop_near_duplicates(docs), [6]), (decontamination.drop_contaminated(docs, bench), [5])):
        assert found.columns == docs.columns
        assert sorted(map(tuple, found.collect())) == [row for row in rows if row[0] not in gone]


def test_toxicity_keeps_the_share_of_toxic_texts_when_it_draws(spark):
    draw = np.random.default_rng(11)
    plain = ["".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(500)]
    toxic = draw.random(4000) < 0.1
    # Made-up texts: the telling word stands in most toxic ones and in some others.
    rows = [(i, " ".join([*draw.choice(plain, 30), *["zwick"] * int(draw.random() < (0.6 if bad else 0.1))]), "en", "s", 1, 7)
            for i, bad in enumerate(toxic)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id bigint, toxic int")
    for most in (10_000, 300):
        scores = [r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels, toxicity.training_part(), most)).collect()]
        assert abs(np.mean(scores) - 0.1) < 0.06


@with_tokenizer
def test_ordered_text_is_likelier_than_shuffled(spark, docs, none):
    draw = np.random.default_rng(6)
    text = "the cat sat on the mat and the dog ran to the park".split()
    rows = [(i, " ".join(text * 20), "en", "s", 1, 7) for i in range(200)] + [(999, " ".join(draw.permutation(text * 20)), "en", "s", 1, 7)]
    found = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark.createDataFrame(rows, DOCS), TOKENIZER).collect()}
    assert found[0].per_token > found[999].per_token + 1 and found[0].n_tokens == 20 * len(text)
    odd = pseudo_likelihood.score_documents(docs, TOKENIZER, steps=5).collect()
    library = Tokenizer.from_file(TOKENIZER)
    sizes = [(r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_tokens) for r in odd) == Counter(sizes)
    assert {(r.n_tokens, r.log_likelihood, r.per_token) for r in odd if r.doc_id in (9, 10)} == {(0, 0.0, None)}
    assert all(r.log_likelihood < 0 for r in odd if r.n_tokens)
    assert pseudo_likelihood.score_documents(none, TOKENIZER, steps=1).count() == 0


@with_tokenizer
def test_rare_words_are_less_likely_than_common_ones_of_the_same_form(spark):
    draw = np.random.default_rng(8)
    common, rare = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)], "qzx"
    texts = [" ".join(draw.choice(common, 100)) for _ in range(300)]
    texts += [" ".join([*common[:50], *common[350:]]), " ".join([*common[:50], *[rare + c for c in common[:50]]])]
    rows = [(i, text, "en", "s", 1, 7) for i, text in enumerate(texts)]
    found = {r.doc_id: r.per_token for r in pseudo_likelihood.score_documents(spark.createDataFrame(rows, DOCS), TOKENIZER).collect()}
    assert found[301] < found[300] - 0.5


def test_chances_equal_a_plain_reading_and_add_up_to_one():
    draw = np.random.default_rng(9)
    size, reach = 700, pseudo_likelihood.REACH
    tree = pseudo_likelihood.Tree(draw.zipf(1.3, size).clip(0, 10**6) * draw.integers(0, 2, size))
    net = pseudo_likelihood.Network(tree)
    text = draw.integers(0, size + 1, 3000)  # with some edges
    for _ in range(5):
        net.learn(text)
    around = text[:2 * reach + 1].copy()
    near = [net.near[t] for t in around]
    hidden = np.tanh(sum(near[i][:16] * net.places[i] + near[reach + 1 + i][16:] * net.places[reach + i] for i in range(reach)))
    hidden[-1] = 1
    groups = np.exp(net.groups @ hidden)
    chances = []
    for token in range(size):
        chance = groups[tree.group[token]] / groups.sum()
        for fork in tree.forks[:tree.depth[token], token]:
            chance /= 1 + np.exp(-(1 if token >= fork else -1) * net.forks[fork] @ hidden)
        chances.append(chance)
        around[reach] = token
        assert np.isclose(net.log_chances(around)[0], np.log(chance), atol=1e-3)
    assert np.isclose(sum(chances), 1, atol=1e-4)


def test_a_step_follows_the_slope_of_the_log_chances():
    draw = np.random.default_rng(13)
    net = pseudo_likelihood.Network(pseudo_likelihood.Tree(draw.integers(0, 50, 300)))
    text = draw.choice(np.append(draw.choice(300, 12), 300), 700)  # with some edges
    for _ in range(3):
        net.learn(text)
    before, total, seen = net.values.copy(), net.slopes.copy(), net.seen.copy()
    rows, slopes = draw.permutation(np.flatnonzero(seen))[:60], np.zeros((60, pseudo_likelihood.WIDTH))
    for i, row in enumerate(rows):
        for column in range(pseudo_likelihood.WIDTH):
            for side in (1, -1):
                net.values[row, column] = before[row, column] + side / 64
                slopes[i, column] += side * 32 * net.log_chances(text).sum(dtype=float)
            net.values[row, column] = before[row, column]
    net.learn(text)
    total = total[rows] + (slopes ** 2).mean(axis=1)
    assert np.allclose(net.slopes[rows], total, rtol=0.02, atol=0.02)
    moved = pseudo_likelihood.RATE * slopes / np.sqrt(total)[:, None]
    assert np.allclose(net.values[rows] - before[rows], moved, atol=3e-3)
    still = np.flatnonzero(seen == 0)
    assert len(still) and (net.values[still] == before[still]).all()


def test_merged_changes_are_means_by_how_often_a_part_saw_a_row():
    draw, parts = np.random.default_rng(12), []
    for part in range(5):
        rows = np.flatnonzero(draw.random(40) < 0.5)
        parts.append((part, 3, rows, draw.integers(1, 9, len(rows)), draw.normal(0, 1, (len(rows), pseudo_likelihood.WIDTH))))
    table = pa.Table.from_pylist([pseudo_likelihood._changes(*part) for part in parts])
    merged, = pseudo_likelihood._merged(table).to_pylist()
    for row, seen, weights in zip(*pseudo_likelihood._read_changes(merged)):
        of = [(n[list(rows).index(row)], w[list(rows).index(row)]) for _, _, rows, n, w in parts if row in rows]
        assert seen == sum(n for n, _ in of)
        assert np.allclose(weights, sum(n * w for n, w in of) / seen, atol=5e-3)


@with_tokenizer
def test_order_of_rare_words_of_one_form_counts(spark):
    draw = np.random.default_rng(10)
    common = [f"c{i}" for i in range(79)]
    words = ["".join(draw.choice(list("abcdefghij"), 6)) for _ in range(900)]
    phrases = [words[i:i + 3] for i in range(0, 900, 3)]
    texts = [sum((phrases[i] for i in draw.permutation(300)[:40]), []) for _ in range(100)]
    texts.append(draw.permutation(texts[0]).tolist())
    docs = spark.createDataFrame([(i, " ".join(common + text), "en", "s", 1, 7) for i, text in enumerate(texts)], DOCS)
    found = {r.doc_id: r.per_token for r in pseudo_likelihood.score_documents(docs, TOKENIZER).collect()}
    assert found[0] > found[100] + 0.5
