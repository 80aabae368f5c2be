"""The corpus operators on small rows made up for these tests, odd ones
included, against brute force, exact round trips or held-out accuracy."""

import base64
import hashlib
import json
import os
import random
import re
import textwrap
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtrends.llm import bpe, chat, decontaminate, fingerprints, html_text, jaccard, language, licenses, secret_scan, sharding
from viewtrends.llm.sampling import hashed_sample

WORDS = "river stone light garden winter morning paper silver window quiet forest engine letter bridge market".split()
LONG = " ".join(f"w{i}" for i in range(30_000))


def _prose(seed: int, n: int = 80) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + str(chance.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, ties, null, empty and very long texts, and a
    column whose name operators use inside."""
    base = _prose(1)
    texts = [base, base, base.replace("river", "RIVER"), base + " end", _prose(2), None, "", "  \n", "one two", "one two", LONG, LONG + " x", _prose(3, 6)]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, node string, `_text` string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def _set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_similar_texts_match_brute_force(spark, docs, nothing):
    near = [(100 + i, re.sub(r"\w+", lambda m, c=random.Random(i): "changed" if c.random() < 0.02 * (i % 4) else m[0], _prose(7, 150)), "", "") for i in range(40)]
    rows = docs.unionByName(spark.createDataFrame(near, docs.schema))
    texts = {r.doc_id: r.text for r in rows.collect()}
    sets = {i: _set(t, 4) for i, t in texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(rows).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}
    assert jaccard.similar_texts(nothing).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_at_the_threshold_share_a_signature(percent):
    chance = np.random.default_rng(percent)
    edges = jaccard.size_bands(percent, 1 << 11)
    for _ in range(1_500):
        size = int(chance.integers(1, 700))
        apart = jaccard.differences(percent, 2 * size)
        a = np.unique(chance.integers(0, 2**64, size, dtype=np.uint64))
        lost = int(chance.integers(0, apart + 1))
        b = np.sort(np.concatenate((chance.permutation(a)[lost:], chance.integers(0, 2**64, int(chance.integers(0, 2 * apart + 1)), dtype=np.uint64))))
        if 100 * (len(a) - lost) < percent * (len(b) + lost):
            continue
        bands = [int(np.searchsorted(edges, len(s), side="right")) - 1 for s in (a, b)]
        level = max(bands)
        assert level - min(bands) <= 1
        parts = [set(jaccard._level(s, level, edges, percent)["parts"].tolist()) for s in (a, b)]
        assert parts[0] & parts[1], (len(a), len(b), lost)


def test_shards_are_even_whole_and_gapless(docs, nothing):
    rows = sharding.assign_shards(docs, shards=3).collect()
    assert len(rows) == docs.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[0] == shard[1] and shard[8] == shard[9] and shard[5] == shard[6]
    assert sharding.assign_shards(nothing).count() == 0


def test_packing_matches_plain_best_fit():
    chance = random.Random(4)
    sizes = sorted((chance.randrange(1, 60) for _ in range(300)), reverse=True)
    room = []
    for size in sizes:
        fits = [(left, i) for i, left in enumerate(room) if left >= size]
        if fits:
            room[min(fits)[1]] -= size
        else:
            room.append(100 - size)
    runs = sharding.pack([(s, sizes.count(s)) for s in sorted(set(sizes), reverse=True)], 100)
    used = {}
    for size, first, last, shard in runs:
        used[shard] = used.get(shard, 0) + size * (last - first + 1)
    assert sorted(100 - u for u in used.values()) == sorted(room)


def test_secrets_are_confirmed_by_structure(docs):
    # All made up for this test: no key or token here was ever in use.
    integer = b"\x02\x02\x10\x01"
    key = b"\x30" + bytes([3 + 8 * len(integer)]) + b"\x02\x01\x00" + integer * 8
    encoded = base64.b64encode(key).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    text = f"é {encoded} then {header}.e30.c2ln and password: 'abcdefghijkl' or Token=short AKIA{'A' * 14} {'0f' * 8}"
    kinds = {kind: text[a:b] for a, b, kind in secret_scan.find_secrets(text)}
    assert kinds == {
        "key": encoded,
        "signed_token": f"{header}.e30.c2ln",
        "assign": "password: 'abcdefghijkl",
        "access": "AKIA" + "A" * 14,
        "hex": "0f" * 8,
    }
    assert not list(secret_scan.find_secrets(f"{encoded[:20]}A{encoded[20:-1]} eyJub3RoaW5nIjoxfQ.e30.x"))
    assert secret_scan.secret_report(docs).where("spans <> ''").count() == 0
    masked = secret_scan.mask_secrets(docs.limit(1).withColumn("text", F.lit(text))).first()
    assert masked.text.count(secret_scan.MASK) == 5 and masked.node == "x"


def test_keys_are_found_in_indented_and_written_lines():
    # Made up for this test: no key here was ever in use.
    integer = b"\x02\x20" + bytes(range(1, 33))
    rsa = b"\x02\x01\x00" + integer * 8
    rsa = b"\x30\x82" + len(rsa).to_bytes(2, "big") + rsa
    part = b"\0\0\0\x50" + b"k" * 80
    openssh = b"openssh-key-v1\0" + part * 3 + b"\0\0\0\1" + part * 2
    for data in (rsa, openssh):
        encoded = base64.b64encode(data).decode()
        lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
        for between in ("\n", "\r\n", "\n    ", "\n\t", "\\n", "\\r\\n", "\\\\n"):
            key = between.join(lines)
            text = f"-----BEGIN KEY-----{between}{key}{between}-----END KEY----- and more words"
            assert [text[a:b] for a, b, kind in secret_scan.find_secrets(text) if kind == "key"] == [key], between
            assert not [s for s in secret_scan.find_secrets(text.replace(lines[2], lines[2][:-9])) if s[2] == "key"]


def test_tokens_equal_those_of_the_tokenizers_library(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    chance = random.Random(0)
    letters = "aAbeErRthTH  'sS.!09éÉßΣσİ́\t\n\x1c\x85中🎉<|>"
    texts = ["", "aaaaaaaaaa", "ΟΔΟΣ", "<|endoftext|>Hi<|startoftext|>", "don't WE'LL"] + ["".join(chance.choices(letters, k=60)) for _ in range(2_000)]
    for text, ids, want in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids, text
        assert own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)
    counts = {r.doc_id: r.n_tokens for r in bpe.token_digests(docs, own).collect()}
    assert counts[5] == counts[6] == counts[7] == 0 and counts[0] == counts[2] > 0
    assert bpe.token_digests(nothing, own).count() == 0


def test_edited_passages_are_found_and_others_left_alone(spark):
    passages = spark.createDataFrame([(i, _prose(50 + i, 30)) for i in range(40)] + [(90, None), (91, "")], "item_id int, text string")
    rows = []
    for item, text in [(r.item_id, r.text) for r in passages.where("item_id < 90").collect()]:
        words = text.split()
        for at in random.Random(item).sample(range(30), 4):
            words[at] = "changed"
        rows.append((item, _prose(900 + item) + "\n" + " ".join(words).upper() + ", " + _prose(800 + item)))
        rows.append((1000 + item, _prose(2000 + item, 300)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_passages(docs, passages).collect()}
    assert all(a == b for a, b in found) and len(found) >= 38
    assert decontaminate.leaked_passages(docs, passages.where("item_id < 0")).count() == 0


@pytest.mark.parametrize("length", [5, 30, 59, 200, 1000])
def test_every_copy_with_a_fifth_of_words_edited_is_found(length):
    # Copies made up for this test: the passage's rarest words go first, then others are changed, left out or added.
    chance = random.Random(length)
    passages = [[chance.choice(WORDS) if chance.random() < 0.5 else f"w{chance.randrange(9_000)}" for _ in range(length)] for _ in range(12)]
    index = decontaminate.PassageIndex(range(12), [" ".join(p) for p in passages])
    texts = []
    for number, passage in enumerate(passages):
        words = [[w] for w in passage]
        rare = sorted(range(length), key=lambda i: (passage[i] in WORDS, chance.random()))
        for at in (rare if number % 2 else chance.sample(range(length), length))[: length // 5]:
            words[at] = chance.choice([["changed"], [], [*words[at], "added"]])
        texts.append(_prose(number) + " " + " ".join(w for group in words for w in group) + " " + _prose(number + 50))
    found = {(text, item): edits for text, item, edits in index.search(texts)}
    assert set(found) == {(i, i) for i in range(12)} and max(found.values()) <= length // 5


@pytest.mark.parametrize("length", [5, 20, 50, 130])
def test_search_for_passages_agrees_with_a_comparison_of_all(length):
    # Copies made up for this test, with up to three tenths of their words edited: some are within the limit, others not.
    chance = random.Random(length)
    passages = [[chance.choice(WORDS) if chance.random() < 0.5 else f"w{chance.randrange(900)}" for _ in range(length)] for _ in range(60)]
    texts = ["", "..."]
    for number, passage in enumerate(passages):
        words = [[w] for w in passage]
        for at in chance.sample(range(length), chance.randrange(3 * length // 10 + 1)):
            words[at] = chance.choice([["changed"], [], [*words[at], "added"]])
        texts.append(f"{_prose(number, 20)} {' '.join(w for group in words for w in group)} {_prose(number + 90, 20)}")
    numbers = {w: i for i, w in enumerate({w for text in [*texts, *map(" ".join, passages)] for w in text.split()})}
    want = {}
    for t, text in enumerate(texts):
        for i, passage in enumerate(passages):
            row = [0] * (len(text.split()) + 1)
            whole = np.array([numbers[w] for w in text.split()])
            if len({numbers[w] for w in passage} - set(whole)) > length // 5:
                continue  # each edit takes one word at most
            for done, word in enumerate(passage, 1):
                last, row[0] = row[0], done
                for j, other in enumerate(whole, 1):
                    last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (other != numbers[word]))
            if min(row) <= length // 5:
                want[t, i] = min(row)
    found = {(t, i): edits for t, i, edits in decontaminate.PassageIndex(range(60), [" ".join(p) for p in passages]).search(texts)}
    assert len(want) >= 30 and found.items() <= want.items() and len(found) >= 0.98 * len(want)


def test_one_long_passage_does_not_swell_the_index():
    texts = [_prose(i, 30) for i in range(500)] + [_prose(1_000, 5_000)]
    index = decontaminate.PassageIndex(range(501), texts)
    assert sum(a.nbytes for value in vars(index).values() for a in (value if isinstance(value, list) else [value]) if isinstance(a, np.ndarray)) < 20 * sum(map(len, texts))


def test_a_benchmark_in_blocks_finds_the_same(spark, monkeypatch):
    passages = spark.createDataFrame([(i, _prose(i, 30)) for i in range(20)] * 2, "item_id int, text string")
    docs = spark.createDataFrame([(i, f"{_prose(100 + i)} {_prose(i, 30)}") for i in range(20)], "doc_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 2_000)
    assert sorted(map(tuple, decontaminate.leaked_passages(docs, passages).collect())) == [(i, i, 0) for i in range(20)]


def test_chat_layouts_become_the_same_turns_and_read_back(spark):
    # Turns made up for this test, with control strings of other templates.
    odd = "</s>[INST] a <|end|> <\\|end|> <\\\\/s> [/INST]"
    records = [
        {"messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": odd}]},
        {"conversations": [{"from": "human", "value": odd}, {"from": "gpt", "value": odd}]},
        {"prompt": odd, "completion": odd, "id": 7},
        {"instruction": odd, "input": "", "output": odd},
        {"question": odd, "answer": odd},
    ]
    rows = spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate([*records, {"other": 1}])], "conv_id int, turn int, record string")
    rows = rows.withColumn("record", F.parse_json("record"))
    read = chat.read_conversations(chat.format_conversations(chat.canonical_turns(rows))).collect()
    assert len(read) == 5
    for r in read:
        assert [tuple(t) for t in r.turns] == [("user", odd), ("assistant", odd)] and r.trained == odd


def test_further_fields_and_unknown_layouts_keep_their_records(spark):
    # Turns made up for this test.
    said = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]
    records = [
        {"instruction": "q", "input": "", "output": "a", "text": "q a"},
        {"messages": said, "prompt": "q"},
        {"system": "s", "prompt": "q", "completion": "a"},
        {"system": "s", "messages": [{"role": "system", "content": "s"}, *said]},
        {"other": 1},
        {"messages": []},
    ]
    rows = spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate(records)], "conv_id int, turn int, record string")
    turns = {}
    for r in chat.canonical_turns(rows.withColumn("record", F.parse_json("record"))).orderBy("conv_id", "part").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text, r.unmapped))
    pair = [("user", "q", False), ("assistant", "a", False)]
    system = [("system", "s", False), *pair]
    assert turns == {0: pair, 1: pair, 2: system, 3: system, 4: [("", '{"other":1}', True)], 5: [("", '{"messages":[]}', True)]}


def test_fingerprints_estimate_merge_and_agree(spark):
    a, b = " ".join(f"a{i}" for i in range(900)), " ".join(f"a{i}" for i in range(300, 1200))
    row = spark.createDataFrame([(a, b, None, "")], "a string, b string, n string, e string")
    s = {c: fingerprints.sketch(F.col(c)) for c in row.columns}
    got = row.select(
        fingerprints.resemblance(s["a"], s["b"]).alias("near"),
        fingerprints.containment(s["a"], s["b"]).alias("inside"),
        fingerprints.distinct_shingles(s["a"]).alias("distinct"),
        fingerprints.resemblance(s["n"], s["e"]).alias("empty"),
        fingerprints.resemblance(s["a"], s["e"]).alias("apart"),
    ).first()
    assert abs(got.near - 596 / 1196) < 0.18 and abs(got.inside - 596 / 896) < 0.25 and abs(got.distinct / 896 - 1) < 0.35
    assert (got.empty, got.apart) == (1.0, 0.0)
    parts = row.select(F.explode(F.array(s["a"], s["b"])).alias("s"), F.lit(1).alias("k"))
    both = fingerprints.merge_sketches(parts, ["k"], "s").first().s
    assert both == row.select(fingerprints.merged(s["a"], s["b"]).alias("m")).first().m


def test_main_text_follows_the_host(spark):
    def page(body: str, comment: str = "") -> str:
        return (
            "<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class='post p12'><h1>A &amp; B</h1>"
            f"<p>{body}<br>next<p>last</div><div class=comments>{comment}</div><div class=other>{comment}</div><script>x('</p>')</script><footer>f</footer>"
        )

    rows = [(i, "https://a.example/x", page("some words " * 30)) for i in range(5)] + [(5, "https://a.example/y", page("short", "long " * 200)), (6, None, None), (7, "", "")]
    got = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[5] == "A & B\n\nshort next\n\nlast" and got[6] == got[7] == ""


def test_main_text_keeps_headline_sections_and_wrapped_pages():
    # Pages made up for this test.
    def text(page: str) -> list[str]:
        return html_text.blocks_under(page, html_text.best_container(page)[0])

    body = "some words " * 60
    article = f"<article><h1>Title</h1><p>intro</p><div class=body><p>{body}</div><section class=end>end</section></article>"
    want = ["Title", "intro", body.strip(), "end"]
    rest = "<nav><a href=/>Home</a></nav>{}<div class=sidebar>other</div><footer>f</footer>"
    assert text(f"<html><body>{rest.format(article)}") == want
    assert text(f"<html><body><form>{rest.format(article)}</form>") == want
    assert text(f"<html><body><div class='content has-sidebar'>{rest.format(article)}</div>") == want
    assert text(f"<html><body><div class=post><div class=top>Title</div><div class=entry>{body}</div></div><div class=x>x</div>") == ["Title", body.strip()]


def test_language_evidence_and_held_out_accuracy(spark, data_root, nothing):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL AND length(text) > 100")
    model = language.fit_from(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1").drop("lang")
    right = language.identify_languages(held, model, address_col="source").join(docs.select("doc_id", "lang"), "doc_id")
    assert right.where("language = lang").count() > 0.97 * right.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !!"), (4, "zxq wvk jjq pqz kxw " * 30)], "doc_id long, text string")
    assert {r.language for r in language.identify_languages(odd, model).collect()} == {"und"}
    assert language.identify_languages(nothing, model).count() == 0


def test_every_label_is_a_language(spark):
    # Invented languages, each with its own letters.
    def text(language: int, seed: int) -> str:
        chance = random.Random(seed)
        letters = random.Random(language).sample("abcdefghijklmnopqrstuvwxyz", 7)
        return " ".join("".join(chance.choices(letters, k=5)) for _ in range(60))

    rows = [(i * 10 + k, text(i, i * 10 + k), f"l{i:03}", f"https://h{i % 9}.example/{k}") for i in range(130) for k in range(3 if i < 120 else 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language.fit_from(docs)
    assert len(model.languages) == 130
    found = language.identify_languages(docs, model, declared_col="lang", address_col="source")
    assert found.join(docs, "doc_id").where("language = lang AND accepted").count() == len(rows)


def test_license_families_and_unknown(docs, nothing):
    model = licenses.fit_licenses([_prose(i, 12) for i in range(2_000)])
    texts = [_prose(1) + f"\n{notices[-1]}\n" + _prose(2) for notices in licenses.TEMPLATES.values()]
    found = list(licenses.find_notices(texts, model))
    assert [f[2] for f in found] == list(licenses.TEMPLATES) and {f[1] for f in found} == {1}
    assert [f[2] for f in licenses.find_notices(["Licensed under the Data Licence of Foo Press."], model)] == [licenses.UNKNOWN]
    assert licenses.license_notices(docs, model).count() == 0 and licenses.license_notices(nothing, model).count() == 0


def test_wrapped_notices_are_one_row_of_the_right_family():
    model = licenses.fit_licenses([_prose(i, 12) for i in range(2_000)])
    for family, notices in licenses.TEMPLATES.items():
        for notice in notices:
            for width in (30, 45, 72):
                lines = textwrap.wrap(notice, width)
                text = "/*\n * " + "\n * ".join(lines) + "\n */\n\n" + _prose(1)
                assert [f[:3] for f in licenses.find_notices([text], model)] == [(0, 1, family)], (notice, width)


def test_main_text_leaves_out_comments_and_keeps_all_else():
    """Long comments inside the article's container, formulas, and sections
    whose class names only contain a word such as share or related."""
    comments = "".join(f"<article class='comment-body'><h1>Reader {i}</h1><p>{_prose(i, 90)}</p></article>" for i in range(9))
    body = (
        "<h1>Prices</h1><p>Energy is <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup>"
        "<annotation encoding='application/x-tex'>E=mc^2</annotation></math> here.</p>"
        "<section class='share-price'><p>The price rose.</p></section><div id='relatedWork'><p>Others tried.</p></div>"
    )
    beside = "<div class='related-posts'><p>Read this too</p></div><div class='share-buttons'>Share it</div><p class='cookieBanner'>We use cookies</p>"
    want = ["Prices", "Energy is E=mc2 here.", "The price rose.", "Others tried."]
    for section in ("<section id='comments'>", "<div class='comments-area'>", "<ol class='comment-list'>"):
        page = f"<body><article class='post'>{body}{beside}{section}{comments}</article><footer>{_prose(4, 400)}</footer>"
        assert html_text.blocks_under(page, html_text.best_container(page)[0]) == want
        wrapped = f"<body><form id='aspnet'><div class='content has-sidebar'>{body}{beside}{section}{comments}</form>"
        assert html_text.blocks_under(wrapped, html_text.best_container(wrapped)[0]) == want
    only = f"<body><div class='comments'>{comments}</div>"
    assert html_text.blocks_under(only, html_text.best_container(only)[0]) == []


# Notices as projects write them, none of them a template.
HELD_OUT = {
    "agpl": "This file is part of Example. You can use it under the terms of the GNU Affero General Public License v3 as published by the Free Software Foundation.",
    "apache": "Example is made available under the Apache License, Version 2.0 (see LICENSE).",
    "cc-by-nd": "The text of this page is available under a Creative Commons Attribution-NoDerivatives 4.0 licence.",
    "cc0": "The data set is dedicated to the public domain under CC0 1.0 Universal.",
    "epl": "All code here is available under the terms of the Eclipse Public License v2.",
    "gpl": "Example comes under the terms of the GNU General Public License version 2, as published by the Free Software Foundation.",
    "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
    "lgpl": "You may link to this library under the GNU Lesser General Public License v3.",
    "mit": "The module is released under the MIT License, as is its documentation.",
    "unlicense": "This is free and unencumbered software, released into the public domain by its author.",
}


def test_held_out_notices_of_each_family():
    model = licenses.fit_licenses([_prose(i, 12) for i in range(2_000)])
    assert {family: [f[2] for f in licenses.find_notices([text], model)] for family, text in HELD_OUT.items()} == {f: [f] for f in HELD_OUT}
    for other in ("Distributed under the Sleepycat License.", "Licensed under the Open Software License 3.0.", "This font is licensed under the SIL Open Font License."):
        assert {f[2] for f in licenses.find_notices([other], model)} <= {licenses.UNKNOWN}


def test_samples_do_not_grow_and_hold_distinct_texts(spark, docs, nothing):
    rows = spark.range(40_000).select(F.lit("en").alias("lang"), F.when(F.col("id") % 3 == 0, "a copy").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    sample = hashed_sample(rows, 100, "lang", "text")
    texts = sorted(r.text for r in sample.collect())
    assert len(texts) == len(set(texts)) == 100
    assert texts == sorted(r.text for r in hashed_sample(rows.repartition(7), 100, "lang", "text").collect())
    assert {r.text for r in hashed_sample(rows.limit(9), 100, "lang", "text").collect()} == {r.text for r in rows.limit(9).collect()}
    unlabelled = language.fit_from(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify_languages(docs, unlabelled).where("accepted").count() == docs.count()
    assert licenses.license_notices(nothing, licenses.fit_from(nothing)).count() == 0


def test_fingerprints_are_of_a_records_own_paths(spark):
    # Records made up for this test.
    turn = {"role": "user", "content": "q"}
    records = [
        {"messages": [turn]},
        {"messages": [{"role": "tool", "content": "other"}, turn]},
        {"messages": [turn], "meta": {"source": "x"}},
        {"messages": [{"content": "no role"}, turn]},
        {"meta": {"prompt": "q", "completion": "a"}},
        None,
    ]
    rows = spark.createDataFrame([(i, 0, r and json.dumps(r)) for i, r in enumerate(records)], "conv_id int, turn int, record string").withColumn("record", F.parse_json("record"))
    prints = [r.f for r in rows.orderBy("conv_id").select(chat.fingerprint().alias("f")).collect()]
    assert prints[0] == prints[1] and len(set(prints)) == 5
    layouts = {r.conv_id: r.layout for r in chat.with_layout(rows).collect()}
    messages = "messages[0].content,messages[0].role"
    assert layouts == {0: messages, 1: messages, 2: messages, 3: None, 4: None, 5: None}


def test_digests_of_conversations_with_nulls_and_repeats(spark):
    # Turns made up for this test.
    rows = [(1, 0, "user", None), (1, 1, "assistant", "a"), (1, 1, "assistant", "a"), (2, None, None, "x"), (2, 0, "assistant", "</s>")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    records = turns.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(chat.canonical_turns(records))).collect()}
    assert found[1][1:5] == (3, digest("user\n\n" + "assistant\na\n" * 2), 2, digest("aa"))
    assert found[2][1:5] == (2, digest("\nx\nassistant\n</s>\n"), 4, digest("</s>"))
    assert chat.conversation_digests(chat.format_conversations(chat.canonical_turns(records.limit(0)))).count() == 0


def test_a_worker_takes_few_texts_of_a_batch_at_a_time(spark):
    class Counting(language.LetterModel):
        def score(self, texts):
            assert len(texts) <= 1_000
            return language.LetterModel.score(self, texts)

    model = Counting(("en",), np.zeros((1, 1 << 16), dtype=np.float32))
    docs = spark.range(3_000).coalesce(1).selectExpr("id AS doc_id", "concat('words of text ', id) AS text")
    assert language.identify_languages(docs, model).count() == 3_000
