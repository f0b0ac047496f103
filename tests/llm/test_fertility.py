"""Quality counts against plain definitions, bands against known texts (all made up)."""

from __future__ import annotations

import base64
import math
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakemarts.llm import fertility
from lakemarts.llm.fertility import Band
from lakemarts.llm.tokenizing import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return fertility.read_model()


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(covered),
    )


def made_up_texts():
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab  \n\t#é\x1c\x85") for _ in range(draw.randint(0, 150))) for _ in range(60)]
    texts += [" ".join(draw.choice(["x", "yy", "z.", "été"]) for _ in range(draw.randint(1, 90))) for _ in range(60)]
    return [*texts, None, "", " \r\n", "a b c", "a b c a b c", "a a a a", "l\n\nl\nl \n \n", "\U0001f600" * 70, "the cat " * 4000]


def test_counts_match_their_definitions(spark, model):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, m int")
    rows = {r.doc_id: r for r in fertility.rate_documents(docs, model, {}).collect()}
    for i, text in enumerate(texts[:-1]):
        expected = plain_counts(text)
        assert tuple(rows[i][n] for n in fertility.COUNTS) == expected, repr(text)
        assert rows[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (rows[i].base_failed and rows[i].kept)
    assert rows[len(texts) - 1].n_repeat_words == 8000


def test_measures_match_the_vocabulary(model):
    text = "Some plain words, été \U00013080 again words, $5 %%% R&D"
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    ids = pieces.encode(text)  # single spaces only, so words can be taken one by one
    shares = [ids.count(i) / len(ids) for i in set(ids)]
    chars = len(text.replace(" ", ""))
    found = fertility.Vocabulary(model).measure(text.encode().split(), chars)
    symbols = sum(any(c in pieces.id_to_piece(i) for c in "#*$%&|") for i in ids) / len(ids)
    expected = (chars / len(ids), sum(map(pieces.is_byte, ids)) / len(ids), -sum(s * math.log2(s) for s in shares), symbols)
    assert found == pytest.approx(expected)
    assert expected[1] > 0 and symbols > 0


def test_learnt_bands_keep_good_texts_and_reject_junk(spark, model):
    draw = random.Random(4)
    words = "the people of this town have always known that winter comes early and stays for a long time".split()
    good = [" ".join(draw.choice(words) for _ in range(draw.randint(60, 120))) for _ in range(300)]
    junk = [" ".join("%x" % draw.getrandbits(64) for _ in range(60)) for _ in range(20)]
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + junk)], schema)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(320)] + [(None, 1), (5, 1)], "doc_id long, quality int")
    bands = fertility.learn_bands_from_labels(docs, labels, model)
    assert list(bands) == ["en"]
    kept = {r.doc_id for r in fertility.good_documents(docs, model, bands).collect()}
    assert len(kept & set(range(300))) >= 285
    assert not kept & set(range(300, 320))


TOWN = "the people of this town have always known that winter comes early and stays for a long time".split()


def test_a_rare_character_rejects_no_clean_text(spark, model):
    draw = random.Random(5)
    good = [" ".join(draw.choice(TOWN) for _ in range(draw.randint(60, 120))) for _ in range(300)]
    bands = fertility.learn_bands(spark.createDataFrame([(t, "en") for t in good], "text string, lang string"), model)
    clean = [" ".join(draw.choice(TOWN) for _ in range(n)) for n in (60, 90, 120)]
    rare = [f"{text} {sign}" for text in clean for sign in "\U0001f916\u2615\u215e"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rare)], "doc_id long, text string, lang string")
    rows = fertility.rate_documents(docs, model, bands).collect()
    assert all(r.byte_share > 0 and r.kept for r in rows)


def test_rare_languages_have_bands_beside_common_ones(spark, model):
    draw = random.Random(6)
    langs = ["en"] * 3000 + ["xx"] * 220
    rows = [(i, " ".join(draw.choice(TOWN) for _ in range(60)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 as quality")
    assert set(fertility.learn_bands_from_labels(docs, labels, model, training_texts=1000)) == {"en", "xx"}


def test_bands_come_from_every_good_text(spark, model, scratch):
    """However many good texts a language has, none is left out (texts made up for the test)."""
    draw = random.Random(8)
    texts = [" ".join(draw.choice(TOWN) for _ in range(draw.randint(50, 70))) for _ in range(400)]
    rows = [(i, texts[i % 400] + f" {i}", "en") for i in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8).cache()
    labels = docs.selectExpr("doc_id", "1 as quality")
    seen = []
    learn = fertility._bands_around
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fertility, "_bands_around", lambda measured, *tail: seen.append(measured.count()) or learn(measured, *tail))
        fertility.learn_bands_from_labels(docs, labels, model)
        assert fertility.rated_documents(spark, scratch).where("kept").count() > 23_000
    assert seen == [24_000, 24_000]
    docs.unpersist()


def test_labels_are_joined_with_measures_not_with_texts(spark, model, capsys):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choice(TOWN) for _ in range(60)), "en") for i in range(300)] + [(300, "$ " * 60, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.range(300).selectExpr("id as doc_id", "1 as quality")
    learn = fertility._bands_around
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fertility, "_bands_around", lambda measured, *tail: measured.explain() or learn(measured, *tail))
        kept = fertility.good_documents_by_labels(docs, labels, model)
    plan = capsys.readouterr().out
    assert "doc_id" in plan and "text" not in plan
    bands = fertility.learn_bands_from_labels(docs, labels, model)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(fertility.good_documents(docs, model, bands).collect())
    assert kept.count() > 290 and kept.where("doc_id = 300").count() == 0


def test_texts_without_a_language_are_judged_by_their_script(spark, model):
    draw = random.Random(7)
    town = lambda: " ".join(draw.choice(TOWN) for _ in range(80))
    good = spark.createDataFrame([(town(), "en") for _ in range(300)], "text string, lang string")
    bands = fertility.learn_bands(good, model)
    # Random bytes made up for the test, encoded like attachments in mail.
    encoded = " ".join(base64.b64encode(draw.randbytes(12)).decode() for _ in range(80))
    greek = " ".join("".join(draw.choice("αβγδεικλμνοπρστυω") for _ in range(5)) for _ in range(80))
    rows = [(i, text, lang) for i, (text, lang) in enumerate((t, n) for t in (town(), encoded, greek) for n in (None, "xx"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in fertility.good_documents(docs, model, bands).collect()} == {0, 1, 4, 5}


@pytest.mark.parametrize("part", [0, 1])
def test_labelled_texts_not_learnt_from(spark, testdata, model, part):
    """Bands from half of the labels reject bad texts of the other half, and keep good ones of any length."""
    root = os.path.join(testdata, "sf0.1")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == part
    bands = fertility.learn_bands_from_labels(docs, labels.where(half), model)
    others = docs.join(labels.where(~half).select("doc_id", "quality"), "doc_id")
    kept = fertility.good_documents(others, model, bands, min_words=1)
    count = lambda rows: {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    total, left = count(others), count(kept)
    assert left[1] >= 0.995 * total[1]
    assert left.get(0, 0) <= 0.05 * total[0]


def test_main_script():
    texts = ["", "12 \U0001f600", "plain", "été", "Это text", "漢字 a"]
    assert [fertility.main_script(t) for t in texts] == ["LATIN"] * 4 + ["LATIN", "CJK"]


def test_odd_tables(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, _measures int")
    assert fertility.learn_bands(docs, model) == {}
    assert fertility.rate_documents(docs, model, {"en": Band(1, 2, 0, 1)}).collect() == []
    good = " ".join(chr(97 + i % 26) + chr(97 + i * 7 % 25) for i in range(80))
    docs = spark.createDataFrame([(None, good, None, 1), (None, good, None, 1), (3, None, "en", 2)], docs.schema)
    kept = fertility.good_documents(docs, model, {})
    assert kept.columns == docs.columns and kept.count() == 2
