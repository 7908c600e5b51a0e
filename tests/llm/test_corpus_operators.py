"""Corpus operators against brute-force versions, public tokenizers and small hand-built rows.

All texts, names, numbers and addresses here are made up for the tests.
"""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpath.llm import (
    byte_bpe,
    licenses,
    main_text,
    mixing,
    personal_data,
    quality_rules,
    simhash,
    token_counts,
    top_k,
    toxicity,
)

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a" * 20_000, "word " * 5_000, "naïve café 日本 😀\r\n\ttab", "ÀÉ  x's  12,5 ", " "]


def _docs(spark, texts, **extra):
    """Rows with ids from 0, repeated columns of other operators included."""
    rows = [(i, text, "en", "web", "taken", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans string, score int")


def _random_texts(n, alphabet, longest=60, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_byte_bpe_equals_the_public_tokenizer_and_decodes_back(spark):
    import tiktoken

    path = byte_bpe.rank_file()
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = ODD_TEXTS + _random_texts(500, ["the", "a", " ", "  ", "\n", "é", "'s", "1", "!", "日", " ", "ing"])
    ids = byte_bpe.encode(F.col("text"), path)
    rows = _docs(spark, texts).select("text", ids.alias("ids")).withColumn("bytes", byte_bpe.decode(F.col("ids"), path)).collect()
    for row in rows:
        assert row["ids"] == public.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()
    both = _docs(spark, texts).select("text", byte_bpe.round_trip(F.col("text"), path).alias("found")).select("text", "found.ids", "found.decoded")
    assert both._jdf.queryExecution().optimizedPlan().toString().count("byte_bpe_round_trip") == 1
    for row in both.collect():
        assert row["ids"] == public.encode_ordinary(row["text"] or "") and bytes(row["decoded"]) == (row["text"] or "").encode()
    assert byte_bpe.decode_ids(pa.array([None, [-1], [10**6]], pa.list_(pa.int32())), path).to_pylist() == [b"", None, None]


def test_unigram_counts_equal_the_public_tokenizer(spark):
    from tokenizers import Tokenizer, models

    path = token_counts.piece_file()
    model, counter = token_counts._model(path)
    special = [i < 3 or model.is_byte(i) for i in range(len(model))]
    vocabulary = [(model.id_to_piece(i), -1e9 if special[i] else model.get_score(i)) for i in range(len(model))]
    public = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    texts = ODD_TEXTS + _random_texts(500, list("abcdeinst  ") + ["the", "\n", "é", "日", "😀"])
    for row in _docs(spark, texts).select("text", token_counts.count_tokens(F.col("text"), path).alias("n")).collect():
        assert row["n"] == (len(public.encode(model.normalize(row["text"])).tokens) if row["text"] else 0)


def test_unigram_ties_keep_the_longest_last_piece():
    assert token_counts.UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "▁": -1.0}).count("ab") == 1


def test_text_counts_equal_a_plain_version():
    for text in _random_texts(400, ["a", "b", " ", " ", "\n", "#", " "], 40):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" ")]
        expected = (len(words), sum(map(len, words)), text.count("#"), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))
        assert quality_rules.count_text(text)[:5] == expected


def test_quality_rules_reject_outliers_and_keep_prose(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice(["river", "of", "stone", "walks", "and", "the", "quiet"]) + rng.choice(["", "", "", ",", "."]) + str(rng.random())[:0] for _ in range(rng.randint(60, 300))) for _ in range(300)]
    prose = [" ".join(f"{word}{rng.randint(0, 999):x}" if rng.random() < 0.6 else word for word in text.split()) for text in prose]
    junk = [" ".join(f"{word}###" for word in text.split()) for text in prose[:20]]
    rows = quality_rules.quality_verdicts(_docs(spark, [*prose, *junk, *ODD_TEXTS])).collect()
    kept = {row["doc_id"]: row["kept"] for row in rows}
    assert len(kept) == 320 + len(ODD_TEXTS)
    assert sum(kept[i] for i in range(300)) >= 299 and not any(kept[i] for i in range(300, 320 + len(ODD_TEXTS)))


@pytest.mark.parametrize("copies", [True, False])
def test_quality_rules_reject_junk_that_is_a_third_of_a_group(spark, copies):
    rng = random.Random(6)
    prose = [" ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(60, 200))) for _ in range(300)]
    junk = [" ".join(f"{word}###" for word in prose[0 if copies else i].split()) for i in range(150)]
    kept = {row["doc_id"]: row["kept"] for row in quality_rules.quality_verdicts(_docs(spark, [*prose, *junk])).collect()}
    assert sum(kept[i] for i in range(300)) >= 297 and not any(kept[i] for i in range(300, 450))


def test_small_groups_have_a_standard_of_their_own(spark):
    """Texts in capitals are usual in one small source and outliers in another; the language alone can't tell."""
    rng = random.Random(7)
    prose = [" ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))) for _ in range(460)]
    rows = [(i, text.upper() if i < 150 or i == 459 else text, "en", "headlines" if i < 150 else "letters") for i, text in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row["doc_id"]: row["kept"] for row in quality_rules.quality_verdicts(docs).collect()}
    assert sum(kept[i] for i in range(459)) >= 456 and not kept[459]


def test_blended_standards_are_those_of_a_mixture(spark):
    rng = np.random.default_rng(2)
    own, wide = rng.normal(1, 2, (90, 5)), rng.normal(0, 1, (30, 5))
    row = lambda origin, x: ("en", origin, len(x), x.mean(0).tolist(), np.linalg.inv(np.cov(x.T, bias=True)).ravel().tolist())
    standards = spark.createDataFrame([row("=a", own), row(None, wide)], "language string, origin string, total long, centre array<double>, precision array<double>")
    found = quality_rules.blended_standards(standards, 30).first()
    both = np.concatenate([own, wide])
    assert np.allclose(found["centre"], both.mean(0)) and np.allclose(np.linalg.inv(np.reshape(found["precision"], (5, 5))), np.cov(both.T, bias=True))


def _classes(fingerprints, max_bits=2):
    """Smallest index of each class, over all pairs."""
    root = list(range(len(fingerprints)))
    while True:
        new = [min(root[j] for j, other in enumerate(fingerprints) if (one ^ other).bit_count() <= max_bits) for one in fingerprints]
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("large", [20_000, 1])
def test_close_fingerprints_form_the_classes_of_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "_LARGE", large)
    rng = random.Random(7)
    prints = [0, (1 << 64) - 1]
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.append(one)
            one ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
    signed = [value - (1 << 64 if value >> 63 else 0) for value in prints]
    nodes = spark.createDataFrame([(i, value) for value, i in {v: i for i, v in reversed(list(enumerate(signed)))}.items()], "node long, fingerprint long")
    found = {row["node"]: row["component"] for row in simhash.classes(simhash.fingerprint_links(nodes)).collect()}
    first = {value: i for i, value in reversed(list(enumerate(prints)))}
    assert [found.get(first[value], first[value]) for value in prints] == _classes(prints)


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(_docs(spark, [*ODD_TEXTS, "One", "one "])).collect()
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in rows}
    assert found[0] == found[1] == found[2] == (0, 0)
    assert found[4] == found[10] == found[11] and found[4][1] == 4
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES_EACH", 20)
    monkeypatch.setattr(top_k, "QUERIES_EACH", 3)
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, 4).tolist() for i in range(90)}
    rows = [(i, [value / 256 for value in vector]) for i, vector in vectors.items()]
    rows += [(100, None), (101, [1.0, None]), (102, [float("nan")]), (103, [float("inf")]), (None, [1.0]), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    found = sorted(map(tuple, top_k.top_k(table.where("vec_id % 10 = 0"), table).collect()))
    expected = []
    for q in range(0, 90, 10):
        scores = sorted((-int(np.dot(vectors[q], vectors[i])), i) for i in vectors if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert found == sorted(expected)


@pytest.mark.parametrize("unit", [256, 1 << 22, 1 << 34])
def test_scores_of_large_components_are_exact(spark, unit):
    vectors = [[600_000.0, 1.0], [700_000.0, -1.0], [700_000.0, 0.0], [-3.0, 2.0]]
    whole = [[int(256 * x) * (unit // 256) for x in vector] for vector in vectors]
    table = spark.createDataFrame([(i, [x * (unit // 256) for x in vector]) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    table = table.select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    assert [row["vector"] for row in table.orderBy("vec_id").collect()] == whole
    scores = {i: sum(a * b for a, b in zip(whole[3], whole[i], strict=True)) for i in range(3)}
    if max(map(abs, scores.values())) < 1 << 63:
        found = top_k.top_k(table.where("vec_id = 3"), table).orderBy("rank").collect()
        assert [(row["vec_id"], row["score"]) for row in found] == sorted(scores.items(), key=lambda one: -one[1])


def test_licence_rules_need_their_sentences_in_order(spark):
    sentences = licenses.SENTENCES
    notice = "\n\n".join(["Copyright 2001 Nobody", *(sentences[name][0] for name in ("bsd-grant", "bsd-source", "bsd-binary"))])
    texts = [notice, sentences["mit-notice"][0], "Some prose. Licensed under\nthe  APACHE License, version 2.0. More.", "A license is a text."]
    found = [(row["doc_id"], row["licence"], row["whole"]) for row in licenses.licence_matches(_docs(spark, [*texts, *ODD_TEXTS])).collect()]
    assert sorted(found) == [(0, "BSD-2-Clause", True), (1, "mit-notice", False), (2, "Apache-2.0", True)]
    assert licenses.Notices(sentences, licenses.RULES).signs == licenses.SIGNS


def test_bsd_notices_with_names_and_further_conditions():
    known = licenses.SENTENCES
    two = f"{known['bsd-grant'][0]}\n\n1. {known['bsd-source'][0]}\n2. {known['bsd-binary'][0]}\n"
    end = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS \"AS IS\"."
    names = known["bsd-names"][0]
    adverts = f"3. {known['bsd-adverts'][0]}\n   This product includes software developed by Alder Mills.\n"
    found = lambda text: [(match["licence"], match["whole"]) for match in licenses.licences(text)]
    assert found(two + end) == [("BSD-2-Clause", True)]
    for name in ("the copyright holder", "Alder Mills, Inc.", "the University of Nowhere, Department of Looms"):
        assert found(f"{two}3. {names.replace(licenses.NAME, name)}\n{end}") == [("BSD-3-Clause", True)]
    assert found(f"{two}{adverts}4. {names.replace(licenses.NAME, 'Alder Mills')}\n{end}") == [("BSD-4-Clause", True)]
    assert found(f"{two}3. The software must not be used on Sundays.\n{end}") == [("BSD-2-Clause", False)]
    assert found(f"{two}3. {names.replace(licenses.NAME, 'word ' * 30)}\n{end}") == [("BSD-2-Clause", False)]


def test_licence_rules_equal_a_search_from_every_sentence():
    rng = random.Random(3)
    sentences = {name: [f"{name} {name} licensed."] for name in "abc"}
    rules = [("AB", ("a", "b")), ("ABC", ("a", "b", "c")), ("C", ("c",))]
    notices = licenses.Notices(sentences, rules)
    for _ in range(300):
        order = rng.choices("abcx", k=rng.randint(0, 12))
        left = [(i, name) for i, name in enumerate(order) if name != "x"]
        expected = []
        for licence, rule in sorted(rules, key=lambda rule: -len(rule[1])):
            fits = [
                run for run in (left[i : i + len(rule)] for i in range(len(left) - len(rule) + 1))
                if tuple(name for _, name in run) == rule and all(b[0] - a[0] <= licenses.GAP + 1 for a, b in zip(run, run[1:], strict=False))
            ]
            # No rule here repeats a sentence, so its matches never overlap.
            expected += [(run[0][0], licence) for run in fits]
            left = [one for one in left if not any(one in run for run in fits)]
        expected += left
        text = " ".join(sentences.get(name, ["Other words."])[0] for name in order)
        assert [match["licence"] for match in licenses.licences(text, notices)] == [name for _, name in sorted(expected)], order


def test_licence_notices_of_common_licences():
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.\n\nThis {} is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY."
    notices = {
        gnu.format("program", "General", "2", "program"): "GPL-2.0-or-later",
        gnu.format("program", "General", "3", "program"): "GPL-3.0-or-later",
        gnu.format("library", "Lesser General", "2.1", "library"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero General", "3", "program"): "AGPL-3.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        "Licensed under the Eclipse Public License 2.0.": "EPL-2.0",
        "This work is licensed under CC0 1.0.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This project is licensed under the GPLv2.": "GPL-2.0-only",
        "Released under the GNU General Public License, version 2 or later.": "GPL-2.0-or-later",
    }
    for text, licence in notices.items():
        assert [(match["licence"], match["whole"]) for match in licenses.licences(text)] == [(licence, True)]


def test_licence_sentences_of_the_caller(spark):
    docs = _docs(spark, ["Free for all gardeners. Ask before you sell.", "Released under the MIT License."])
    own = {"garden": ["Free for all gardeners."], "sell": ["Ask before you sell."]}
    found = licenses.licence_matches(docs, sentences=own, rules=[("Garden", ("garden",)), ("Garden-Sale", ("garden", "sell"))])
    assert [(row["doc_id"], row["licence"]) for row in found.collect()] == [(0, "Garden-Sale")]


def test_mixing_reaches_the_target_weights(spark):
    english, german = "the quick brown fox jumps over the lazy dog ", "der schnelle braune Fuchs springt über den faulen Hund "
    model = mixing.train([english * k for k in range(1, 9)] + [german * k for k in range(1, 9)], ["en"] * 8 + ["de"] * 8)
    docs = _docs(spark, [english * (1 + i % 7) for i in range(300)] + [german * 3] * 60 + ODD_TEXTS[:4])
    rates = mixing.document_rates(docs, model, {"en": 0.5, "de": 0.5}).toPandas()
    expected = np.stack(rates["shares"]) * (rates["tokens"] * rates["rate"]).to_numpy()[:, None]
    assert np.allclose(expected.sum(axis=0) / expected.sum(), 0.5, atol=0.01)
    assert rates["rate"].min() >= 1
    mixed = mixing.mixed(docs, model, {"en": 0.5, "de": 0.5})
    assert mixed.columns == docs.columns and mixed.count() == rates["copies"].sum()
    assert mixed.select("doc_id").distinct().count() == 364


def _weights(rates):
    expected = np.stack(rates["shares"]) * (rates["tokens"] * rates["rate"]).to_numpy()[:, None]
    return expected.sum(axis=0) / expected.sum()


def test_mixing_without_some_documents_or_targets(spark):
    english, german, french = "the quick brown fox jumps over the lazy dog ", "der schnelle braune Fuchs springt über den faulen Hund ", "le renard brun saute par-dessus le chien "
    texts = [text * k for text in (english, german, french) for k in range(1, 9)]
    model = mixing.train(texts, ["en"] * 8 + ["de"] * 8 + ["fr"] * 8)
    docs = _docs(spark, [english * 3] * 40 + [german * 3] * 20)
    with pytest.warns(UserWarning, match="no documents of it"):
        rates = mixing.document_rates(docs, model, {"en": 0.4, "de": 0.4, "it": 0.2}).toPandas()
    de, en, _ = _weights(rates)
    assert abs(de - en) < 0.01
    # An unwanted domain can only go if rates may fall to zero.
    assert _weights(mixing.document_rates(docs, model, {"en": 1, "de": 0}, min_rate=0).toPandas())[0] < 0.01
    assert mixing.document_rates(docs, model, {"en": 1, "de": 0}).toPandas()["rate"].between(0.99, 1.01).all()
    assert mixing.document_rates(_docs(spark, []), model, {"fr": 1}).count() == 0
    nothing = mixing.train([], [])
    assert mixing.mixed(docs, nothing, {"en": 1}).count() == 60


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_personal(kind, match):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_patterns_equal_simple_ones(spark):
    texts = ODD_TEXTS + _random_texts(1500, ["a", "b_", "@", "@x", ".", ".c", "1", "25", "0", "300", "1.2.3", "+4", " ", "-", "4111111111111111", "😀", "("], 25)
    found = personal_data.find_personal_data(_docs(spark, texts)).select("doc_id", personal_data.joined(F.col("base")).alias("base"))
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if _is_personal(kind, m[0])]
        assert row["base"] == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)), text


def test_the_classifier_weighs_the_votes():
    """Where context alone tells most of the spans apart, its single vote is enough; where it says nothing, two votes are needed."""
    telling = {("name", 1, 1, 1): 400, ("name", 0, 0, 0): 900, ("name", 0, 0, 1): 60, ("name", 1, 0, 1): 200, ("name", 0, 1, 1): 200}
    accepted = personal_data.learn_votes(telling)
    assert ("name", 0, 0, 1) in accepted and ("name", 0, 0, 0) not in accepted
    even = {("name", a, b, c): 10 for a in (0, 1) for b in (0, 1) for c in (0, 1)}
    assert personal_data.learn_votes(even) == {pattern for pattern in even if sum(pattern[1:]) >= 2}


def test_voted_spans_and_masking(spark):
    texts = ["Please call my phone (212) 555-0187 today"] * 30 + ["Figures 12 345 6789 and 99 100 1000 grew", None]
    found = personal_data.find_personal_data(_docs(spark, texts))
    rows = _docs(spark, texts).select("doc_id", "text").join(found, "doc_id").select("doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("text"))
    masked = {row["doc_id"]: row["text"] for row in rows.collect()}
    assert masked[0] == "Please call my phone [phone] today" and masked[30] == texts[30] and masked[31] is None


def test_main_text_leaves_page_furniture_out():
    story = "<h1>A &amp; B</h1><p><b>First\n line<br>goes on.<p>Short.<ul><li>One <i>two</i></li></ul>"
    furniture = "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies on every page of this site.</div>"
    for tag in ("article", "main", "div"):
        page = f"<html><head><title>T</title></head><body><header>Site</header>{furniture}<{tag}>{story}</{tag}><div id=comments><p>I liked this story a lot!</p></div><footer>&copy;</footer><script>var a='<p>x</p>'</script>"
        assert main_text.main_text(page) == "A & B\n\nFirst line goes on.\n\nShort.\n\nOne two"
    assert [main_text.main_text(page) for page in ("", "<nav>a</nav>", "<", "plain")] == ["", "", "<", "plain"]


STORY = "<h1>A long walk</h1>" + "<p>The river turns north behind the old mill and nobody follows it further.</p>" * 4
STORY_TEXT = "\n\n".join(["A long walk", *["The river turns north behind the old mill and nobody follows it further."] * 4])


def test_main_text_of_pages_without_the_end_of_their_head():
    for start in ("<body>", "<div>", ""):
        page = f"<html><head><meta charset=utf-8><title>T</title><noscript><img src=a>Off</noscript>{start}{STORY}"
        assert main_text.main_text(page) == STORY_TEXT
    assert main_text.main_text("<head><title>T</title>Only a line") == "Only a line"


def test_main_text_in_wrappers_named_like_furniture():
    comments = "<div id=comments><article><p>What a fine walk, I went there last year with my brother.</p></article></div>"
    for wrapper in ("div class=content-sidebar-wrap", "div class=no-sidebar", "form id=page"):
        for tag in ("article", "div"):
            page = f"<body><{wrapper}><{tag}>{STORY}</{tag}><div class=sidebar><p>Read more</p></div>{comments}</{wrapper.split()[0]}></body>"
            assert main_text.main_text(page) == STORY_TEXT


def test_main_text_holds_the_whole_story_whatever_its_elements():
    teasers = "<section>" + "<article><p>A lamp in the harbour</p></article>" * 2 + "</section>"
    assert main_text.main_text(f"<body><div>{STORY}</div>{teasers}</body>") == STORY_TEXT
    parts = f"<article>{STORY}</article>" * 2
    assert main_text.main_text(f"<body><p>Menu</p><main>{parts}</main></body>") == f"{STORY_TEXT}\n\n{STORY_TEXT}"
    assert main_text.main_text(f"<body><article><h1>Title</h1><div>{STORY}</div></article></body>") == f"Title\n\n{STORY_TEXT}"


def test_main_text_of_elements_that_never_end():
    start = time.monotonic()
    for element in ("<div>word ", "<b>word "):
        # The region is the innermost element with nearly all of the text.
        assert main_text.main_text(element * 100_000).count("word") >= 85_000
    assert main_text.main_text("<section><a>word</i> " * 100_000)
    assert time.monotonic() - start < 60


def test_toxic_words_are_learnt_from_labelled_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    # "grumplo..." and "snark" are invented insults.
    insults = ["snark", "grumploid", "grumplous", "grumplow"]
    texts, toxic = [], []
    for i in range(600):
        text = rng.choices(words, k=40)
        toxic.append(i % 5 == 0)
        texts.append(" ".join(text[:20] + rng.choices(insults, k=2) + text[20:] if toxic[-1] else text))
    model = toxicity.train(texts[:450], toxic[:450])
    assert [model.score(text)[0] >= 0.5 for text in texts[450:]] == toxic[450:]
    emissions = [model.emission(word) for word in texts[450].split()]
    at = [i for i, emission in enumerate(emissions) if emission != model.bias]
    whole, _ = toxicity.marginals(np.array([emissions]), np.array(model.moves))
    assert np.allclose(model.probabilities([emissions[i] for i in at], at, len(emissions)), whole[0][at])
    rows = _docs(spark, ["He is a Grumplonaut!", *ODD_TEXTS]).select(model.find(F.col("text")).alias("f")).collect()
    assert [(s["start"], s["end"]) for s in rows[0]["f"]["spans"]] == [(8, 20)]
    assert rows[1]["f"]["score"] == rows[2]["f"]["score"] == 0 and all(row["f"]["score"] < 0.5 for row in rows[1:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_return_a_row_for_each_row_of_their_table(spark, data_root, folder):
    from clickpath.llm import queries

    sf_dir = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    for query in (queries.simhash_classes, queries.personal_data_spans, queries.mixing_rates, queries.toxicity_scores):
        assert query(spark, sf_dir).count() == docs
    assert queries.page_texts(spark, sf_dir).where("text is not null").count() == spark.read.parquet(f"{sf_dir}/pages.parquet").count()
