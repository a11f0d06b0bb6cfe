"""Ranked search, dataset manifest and licence scans against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from regdesk.llm import licenses, manifest, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `left.right` string"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(3)
    vocabulary = ["the", "Of", "été", "x1", "ÄB"] + [f"w{n}" for n in range(300)]
    some = lambda n: " ".join(chance.choices(vocabulary, [50 / (i + 1) for i in range(len(vocabulary))], k=n))
    texts = [some(chance.randint(1, 120)) for _ in range(600)] + [some(30_000), None, "", "#$ %\n"] + [some(40)] * 50
    return [(7 * i + 1, t, chance.choice(["en", "en", "en", "fr", None, "", "é"]), chance.choice(["a", None]),
             chance.choice([None, 3, len(t or "")]), None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def best(rows, text, k):
    held = [(doc, Counter(terms(t))) for doc, t, *_ in rows]
    documents, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders, scores = Counter(t for _, c in held for t in c), []
    for doc, c in held:
        m = 25 + 75 * c.total() * documents // total
        score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms(text) if t in c)
        if score > 0:
            scores.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("cells, block, group", [(search.CELLS, search.BLOCK, search.QUERIES), (20_000, 3, 4)])
def test_search_finds_what_scoring_every_document_finds(spark, rows, docs, monkeypatch, cells, block, group):
    monkeypatch.setattr(search, "QUERIES", group)
    asked = {1: "the w1 W1 w250 été", 2: rows[3][1], 3: "nowhere", 4: None, 5: "", 6: "w299", 7: rows[-1][1], 8: "of the"}
    queries = spark.createDataFrame([*asked.items(), (1, asked[1])], "item_id long, text string")
    got = defaultdict(list)
    for r in search.search(docs, queries, 10, cells, block).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r.rank, r.doc_id, r.score))
    assert got == {q: found for q, text in asked.items() if (found := best(rows, text, 10))}


def test_search_of_and_for_nothing(spark, docs):
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "the"), (5, "the"), (5, "the")], "doc_id long, text string")
    assert [r.doc_id for r in search.search(unnamed, queries).orderBy("rank").collect()] == [None, 5, 5]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of nodes, and for each its siblings on the way as (left, right)."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for side in range(len(run)):
                for leaf in groups[i + side]:
                    paths[leaf].append(("".join(run[:side]), "".join(run[side + 1:])))
            above.append(sha(*run))
            merged.append(sum(groups[i:i + 2], []))
        nodes, groups = above, merged
    return nodes[0], paths


def leaf(doc, source, lang, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)))


@pytest.mark.parametrize("levels", [0, 3, 12])
def test_manifest_equals_a_plain_tree(docs, rows, levels):
    by_lang = defaultdict(list)
    for doc, text, lang, source, n_chars, *_ in sorted(rows):
        by_lang[lang].append((doc, source, lang, n_chars, text))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([leaf(*r) for r in by_lang[x]]) for x in langs]
    root, tops = climb([t[0] for t in trees])
    want = {}
    for lang, (subroot, paths), top in zip(langs, trees, tops):
        for row, path in zip(by_lang[lang], paths):
            doc, source, _, n_chars, text = row
            node = leaf(doc, source, lang, n_chars + 1 if n_chars is not None and zlib.crc32(str(doc).encode()) % 7 == 0 else n_chars, text)
            for left, right in path + top:
                node = sha(left, node, right)
            want[doc] = (leaf(*row), subroot, root, sha(*(a + b for a, b in path + top)), node, node == root)
    assert {r[0]: tuple(r)[1:] for r in manifest.tamper_report(docs, levels).collect()} == want
    assert 0 < sum(not w[-1] for w in want.values()) < len(want)


def test_manifest_of_few_and_equal_rows(spark, docs):
    assert manifest.tamper_report(docs.limit(0)).count() == 0
    alone = manifest.tamper_report(docs.limit(1)).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == sha()
    again = spark.createDataFrame([(None, "a", None, None, None)] * 5, "doc_id long, text string, lang string, source string, n_chars long")
    found = manifest.tamper_report(again).collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1


def test_license_names_and_labels(spark):
    texts = {
        "Released under the MIT License.": (1, 3, 3, "mit", "mit"),
        "the GNU General\nPublic-License, version 3; gnu general public license": (2, 1, 7, "gpl", "gpl,gpl-3.0"),
        "Licensed under CC BY-NC 4.0.": (1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"),
        "licensed under the Apache License, Version 2.0": (1, 3, 3, "apache", "apache,apache-2.0"),
        "SPDX-License-Identifier: BSD-3-Clause": (0, None, None, "", "bsd-3-clause"),
        "GNU Lesser General Public License": (0, None, None, "", "lgpl"),
        "mit der Lizenz, summit licenses, cc bystander": (0, None, None, "", ""),
        "mit licenseé": (0, None, None, "", ""), "": (0, None, None, "", ""), None: (0, None, None, "", ""),
        "x " * 50_000 + "mit license": (1, 50_000, 50_000, "mit", "mit"),
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    for i, (text, want) in enumerate(texts.items()):
        assert got[i].n_words == len(terms(text))
        assert tuple(got[i])[2:7] == want, text
        assert (got[i].score > 0) == bool(want[4]) and got[i].score <= 1
    assert licenses.license_report(docs.limit(0)).count() == 0


def test_keywords_never_hide_a_signature():
    """Every keyword is part of what its rule looks for, outside optional parts; so leaving rules out changes nothing."""
    assert len(licenses.rules()) > 300
    for rule in licenses.rules():
        plain = re.sub(rb"\(\?:[^()]*\)\?", b"", rule.pattern.pattern)
        for word in rule.keywords:
            assert re.search(rb"(?<![a-z0-9])" + word + rb"(?![a-z0-9?])", plain), rule


def test_only_outermost_places_stay():
    chance = random.Random(1)
    for _ in range(300):
        places = [licenses.Place(a := chance.randrange(20), a + chance.randrange(1, 8), chance.randrange(1, 4), str(i)) for i in range(12)]
        kept, want = licenses._outermost(places), []
        for p in sorted(places, key=lambda p: (-p.rank, p.start, -p.end)):
            if not any(q.start <= p.start and p.end <= q.end for q in want):
                want.append(p)
        assert sorted(want) == kept
