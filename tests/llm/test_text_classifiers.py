"""Language identification and toxicity on small invented texts and on held-out rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.hashing import NOT_ALPHANUMERIC, shingles, word_hashes
from starloom.llm.language_id import LanguageProfiles, drop_undetermined, identify_languages, ngrams, ranked
from starloom.llm.toxicity import ConvolutionalClassifier, best_threshold, drop_toxic, score_toxicity, word_features


def test_word_hashes_follow_words_not_their_place():
    a, b = word_hashes("Red\tfish  red")[0], word_hashes("red")[0]
    assert len(a) == 3 and a[0] == a[2] == b[0] != a[1]
    assert len(word_hashes(None)[0]) == len(word_hashes(" \n")[0]) == 0
    whole, start = word_hashes("walking walked", NOT_ALPHANUMERIC, (4,))
    assert whole[0] != whole[1] and start[0] == start[1]


def test_shingles_keep_word_order():
    one, other = (shingles(word_hashes(t)[0], 2) for t in ("a b a b", "b a"))
    assert len(one) == 2 and len(other) == 1 and np.isin(other, one).all()
    assert (shingles(word_hashes("a b")[0], 5) != shingles(word_hashes("b a")[0], 5)).all()
    assert len(shingles(word_hashes("one")[0], 2)) == 1 and not len(shingles(word_hashes("")[0], 2))


def test_ngrams_and_ranks():
    assert not len(ngrams(None)) and not len(ngrams("123 !?"))
    assert len(ngrams("Ab")) == 2 + 3 + 2  # a b, _a ab b_, _ab ab_
    assert ranked(np.array([5, 3, 3, 9, 5, 1]), 3).tolist() == [3, 5, 1]


def test_profiles_without_rows_tell_nothing():
    assert LanguageProfiles([], np.zeros(0, np.int64), np.zeros((0, 0)), 10).predict("text") == ("und", 0.0)


def test_undetermined_documents_go_and_columns_stay(spark):
    rows = [(1, "the cat and the dog", "en", 7), (1, "the cat and the dog", "en", 7), (2, None, "en", 7), (3, "", None, 7),
            (4, "12 % 34", "de", 7), (5, "der Hund und die Katze", "de", 7), (6, "the hat and the log", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = drop_undetermined(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 5, 6]
    assert drop_undetermined(docs.where("false")).count() == 0


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert len(rows) > 200 and (rows["lang"] == rows["lang_pred"]).mean() > 0.98 and rows["score"].between(0, 1).all()


def test_classifier_learns_a_word_and_ignores_unseen_ones():
    texts = [word_features(f"w{i} " + ("bad" if i % 2 else "fine")) for i in range(60)]
    net = ConvolutionalClassifier()
    net.train(texts, np.arange(60) % 2, steps=80)
    assert net.logit(word_features("never seen bad")) > 0 > net.logit(word_features("never seen fine"))
    assert net.logit(word_features(None)) == net.logit(word_features("")) == pytest.approx(net.logit(word_features("zzz yyy")), abs=1e-5)


def test_threshold_lies_in_the_widest_gap():
    assert best_threshold(np.array([-3.0, -1.0, 3.0, 4.0]), np.array([0, 0, 1, 1]), 5.0) == 1.0


def test_toxic_documents_go(spark):
    # invented insults and compliments
    rows = [(i, f"story {i} tells of a " + ("nasty brute" if i % 2 else "gentle friend"), "en") for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", None)], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    kept = {r["doc_id"] for r in drop_toxic(docs, labels).collect()}
    assert kept == {i for i in range(120) if i % 2 == 0} | {500, 501}
    assert drop_toxic(docs, labels.where("false")).columns == docs.columns


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = score_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = rows[rows["toxic"] == 1], rows[rows["toxic"] == 0]
    assert toxic["predicted"].mean() > 0.8 and clean["predicted"].mean() < 0.03
