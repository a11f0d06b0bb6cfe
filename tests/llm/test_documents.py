"""Document jobs against plain versions of themselves. All texts are made up for the tests."""

import glob
import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regdesk.llm import language, packing, pieces, quality, queries, scoring, simhash, substring

SCHEMA = "doc_id long, text string, lang string, measures string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    some = lambda n: " ".join(chance.choice(["the", "of", "été", "Rain", "x&y", "zebra", "lamp", "under"]) for _ in range(n))
    passage, text = some(60), some(300)
    texts = [text, text, text + " end", None, "", " \n\t ", "one", "the of", passage + "\n" + some(50), some(40) + " " + passage,
             "\n".join([some(12)] * 5), "a b c d e " * 200, some(20_000), "# $ %\n\n# $ %", "a\x0bb\x0cc\r\nd"]
    return [(i * 3, t, "en", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        w = words(text)
        grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert tuple(got[doc])[1:6] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""),
                                        len(lines) - len(set(lines)), len(again))
        assert got[doc].base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))


def test_repeated_passages(docs, rows):
    seen = set()
    got = {r.doc_id: r for r in substring.repeat_report(docs).collect()}
    for doc, text, *_ in rows:
        w, gone = words(text), set()
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert tuple(got[doc])[1:] == (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert substring.without_repeats(docs).columns == docs.columns
    assert substring.without_repeats(docs).count() == len(rows)


def test_fingerprints_and_groups(spark, docs, rows):
    def plain(text):
        w = (text or "").encode().lower().split()
        k = min(3, len(w))
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + k]), 42) for i in range(len(w) - k + 1)] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {doc: plain(text) for doc, text, *_ in rows}
    group = {doc: doc for doc in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_report(docs).collect()}
    assert got == {doc: (f"{marks[doc]:016x}", group[doc]) for doc in marks}


def test_close_pairs_finds_every_pair_once(spark):
    chance = random.Random(1)
    base = [chance.getrandbits(63) for _ in range(20)]
    marks = sorted({m ^ (1 << chance.randrange(63)) ^ (1 << chance.randrange(63)) for m in base for _ in range(12)})
    table = spark.createDataFrame(list(enumerate(marks)), "id long, fingerprint long")
    got = sorted(tuple(r) for r in simhash.close_pairs(table, 2, 6).collect())
    assert got == [(i, j) for i, a in enumerate(marks) for j, b in enumerate(marks) if i < j and (a ^ b).bit_count() <= 2]


def test_packing_keeps_every_id_once(docs, rows):
    import zlib

    import numpy as np

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing.encoder(file)
    got = packing.pack(docs, file, capacity=256).collect()
    ids = {doc: [*encode(text or ""), 1] for doc, text, *_ in rows}
    for r in got:
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (zlib.crc32(own.tobytes()), len(ids[r.doc_id])) == (r.ids_crc32, r.doc_tokens)
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_ids_equal_those_of_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    long = " " * 1_100_000
    for text in ("", "It's 3 <|endoftext|>\x1c\x1f\u3000é", long, f"a{long}b", f"a {long}\nb\n{long}", "\n" * 1_100_000 + "\x1cx"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def check_backoff_scores(docs, rows, order):
    texts = {doc: words(text) for doc, text, *_ in rows}
    size = sum(map(len, texts.values()))
    grams = {doc: Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for doc, w in texts.items()}
    total = sum(grams.values(), Counter())
    got = scoring.backoff_scores(docs, order).collect()
    assert len(got) == len(rows)
    for r in got:
        w, expected = texts[r.doc_id], 0.0
        seen = lambda g: total[g] - grams[r.doc_id][g]
        for i in range(len(w)):
            value = max(seen((w[i],)), 1) / size
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(w[i - n + 1:i + 1])
                value = seen(gram) / max(seen(gram[:-1]), 1) if seen(gram) else 0.4 * value
            expected += math.log10(value)
        assert r.log10_sum == pytest.approx(expected, abs=1e-6)
        assert (r.score is None) == (not w)


def test_backoff_scores(docs, rows):
    check_backoff_scores(docs, rows, 3)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_backoff_scores_of_other_orders(docs, rows, order):
    check_backoff_scores(docs, rows, order)


def test_backoff_scores_shuffle_less_than_four_times_the_table(spark, scratch):
    def blocks():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        files = []
        while found.hasNext():
            files.append(found.next())
        return {f.getPath(): f.length() for f in files}

    chance = random.Random(3)
    known = ["".join(chance.choices("etaoinshrdlu", k=chance.randint(2, 8))) for _ in range(50_000)]
    often = list(accumulate(1 / (i + 10) for i in range(len(known))))
    texts = [(i, " ".join(chance.choices(known, cum_weights=often, k=400))) for i in range(3_000)]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/documents")
    size = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/documents/*.parquet"))
    before, scores = blocks(), scoring.backoff_scores(spark.read.parquet(f"{scratch}/documents"))
    assert len(scores.collect()) == len(texts)
    written = sum(length for path, length in blocks().items() if path not in before)
    assert size < written < 4 * size


def test_language_on_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = language.language_report(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    assert got.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_sample_is_bounded(spark, monkeypatch):
    long = " ".join(f"word{i}" for i in range(5_000))
    table = spark.createDataFrame([(1, long, "en", None)] * 50 + [(2, "kurz", "de", None), (3, None, "de", None)], SCHEMA)
    monkeypatch.setattr(language, "fit", lambda texts, labels: (texts, labels))
    texts, labels = language.train(table, most_chars=1_000)
    assert labels == ["de", "en"] and texts[0] == "kurz" and len(texts[1]) == 1_000 and texts[1] in long


def test_language_of_texts_without_letters(docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, language.train(docs)).collect()}
    assert got[9] == got[12] == got[39] == ("und", 0.0)
    assert got[18][0] == "en" and 0 < got[18][1] <= 1


def test_texts_in_no_learned_language_go_and_others_stay(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert language.in_known_language(unlabelled).count() == table.where(F.col("text").rlike(r"\p{L}")).count() > 0
    # German texts pass for unlabelled ones of a corpus whose labels name three other languages.
    three = table.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = {r.doc_id for r in language.in_known_language(three).select("doc_id").collect()}
    share = lambda rows: sum(r.doc_id in kept for r in rows) / len(rows)
    lettered = table.where(F.col("text").rlike(r"\p{L}"))
    assert share(lettered.where("lang = 'de'").collect()) < 0.9
    assert share(lettered.where("lang != 'de'").collect()) > 0.99


def test_stages_leave_other_columns_alone(spark):
    rows = [(i, "the rain fell on the old house and the river rose", "en", 7.5, "x", "u") for i in (1, None)]
    rows += [(3, "½ ②", None, 7.5, "x", "u"), (4, "la pluie tombe sur la maison et la rivière monte", "fr", 7.5, "x", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, `meta.url` string")
    for stage, left in ((language.in_known_language, 3), (simhash.first_of_each_group, 4), (substring.without_repeats, 4)):
        got = stage(docs).collect()
        assert len(got) == left and {tuple(r)[3:] for r in got} == {(7.5, "x", "u")}
    judged = {r.doc_id: r.lang_pred for r in language.language_report(docs).collect()}
    assert judged[3] == "und"


def test_corpus_becomes_sequences(spark, scratch):
    """The whole pipeline: an exact copy and a text without letters go, the rest is packed."""
    import corpus_pipeline

    chance, common = random.Random(9), "the of and to in is that for it rain house river old street".split()
    texts = [" ".join(chance.choices(common, k=80)) for _ in range(12)]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate([*texts, texts[0], "1 2 3 " * 20, "short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(12))


def test_pieces_round_trip_and_best_score(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r.text for r in pieces.decode(pieces.encode(docs, file), file).collect()}
    assert got == {doc: text for doc, text, *_ in rows}
    model = pieces.Pieces(file)
    score = {model.model.id_to_piece(i): s for i in range(model.model.get_piece_size())
             for _, j, s in [model.automaton.get(model.model.id_to_piece(i), (0, -1, 0))] if j == i}
    chance = random.Random(4)
    for word in ["▁undertaking", "▁zebra", "▁été", *("▁" + "".join(chance.choices("abcdeéinrstu", k=chance.randint(1, 15))) for _ in range(300))]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[at] + score.get(word[at:end], -1e9) for at in range(end)))
        ids = model.segment(word)
        assert "".join(map(model.model.id_to_piece, ids)) == word and ids == model._segment_with_unknown(word)
        assert sum(score[model.model.id_to_piece(i)] for i in ids) == pytest.approx(best[-1])


def test_pieces_of_odd_and_no_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", None, " ", "\u4e00\U0001f600" * 40, "x" * 100_000, "long" * 40 + " a", "\x00 b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, file), file).collect()}
    assert [got[i].text for i in range(len(texts))] == texts
    assert got[0].ids == [] and got[1].ids is None
    assert pieces.decode(pieces.encode(docs.limit(0), file), file).count() == 0


def test_decoding_costs_little_more_than_the_model():
    model = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).model
    chance = random.Random(3)
    lists = [None, [], *([chance.randrange(300, 30_000) for _ in range(chance.randint(1, 600))] for _ in range(500))]
    ids = pa.array([[5], *lists], pa.list_(pa.int32())).slice(1)
    alone = lambda: [None if i is None else model.decode(i) for i in lists]
    assert pieces.texts_of(model, ids) == alone()

    def seconds(job):
        start = time.process_time()
        job()
        return time.process_time() - start

    assert min(seconds(lambda: pieces.texts_of(model, ids)) for _ in range(5)) < 2.5 * min(seconds(alone) for _ in range(5))


def test_every_document_is_decoded(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    got = {r.doc_id: r for r in queries.encode_and_decode_from(spark, folder).collect()}
    assert {doc: r.text for doc, r in got.items()} == texts
    assert all(bool(r.ids) == bool(r.text) for r in got.values())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    jobs = (quality.quality_report, substring.repeat_report, simhash.near_duplicate_report, language.language_report,
            scoring.backoff_scores, lambda d: packing.pack(d, file))
    for job in jobs:
        assert job(none).count() == 0
