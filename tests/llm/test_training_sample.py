"""Samples and measures that models are trained on, on rows made up here."""

import numpy as np

from pyspark.sql import functions as F

from bookframe.llm import quality_model, sampling, toxicity


def test_copies_take_no_room_in_training(spark, monkeypatch):
    rows = [(None if i % 3 else f"text {i // 6} of many", i % 2) for i in range(900)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    fitted = []

    def fit(rows, labels, width, *rest, weights=None, **settings):
        fitted.append((rows.n, weights))
        return np.zeros(width), 0.0

    monkeypatch.setattr(quality_model, "fit_logistic", fit)
    monkeypatch.setattr(toxicity, "fit_logistic", fit)
    quality_model.train(labelled, max_rows=60)
    toxicity.fit(labelled, max_rows=60)
    assert len(fitted) == 2 and all(5 < n <= 60 for n, _ in fitted)
    assert all(abs(w.sum() - 60) < 20 for _, w in fitted)  # a third of the rows have a text, the others none
    assert fitted[0][1].max() == 40


def test_all_texts_are_drawn_when_they_fit(spark):
    rows = spark.createDataFrame([(i % 7,) for i in range(20)], "k int")
    drawn = {r.k: r.weight for r in sampling.draw_texts(rows, ["k"], 20).collect()}
    assert drawn == {k: 3.0 if k < 6 else 2.0 for k in range(7)}


def test_signs_far_back_in_a_word_count():
    measures, _, _ = quality_model.describe("a-b-c-d-e-f-g-h#! plain", {})
    assert measures["symbols"] == measures["exclaimed"] == 0.5


def test_models_of_empty_tables(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert quality_model.quality_scores(spark, out_dir).count() == 0
    assert toxicity.score_documents(docs, labels, F.col("doc_id") > 5).count() == 0


def test_labelled_texts_are_drawn_once_with_the_weight_of_their_copies(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (3, "b", 0), (4, None, 0), (5, "", 0), (6, "c", 0), (3, "other", 0)],
                                 "doc_id long, text string, weight int")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, None), (9, 1)], "doc_id long, label int")
    drawn = {(r.text, r.label): r.weight for r in toxicity.draw_labelled(docs, labels).collect()}
    assert drawn == {("a", 1.0): 2.0, ("b", 0.0): 1.0, ("other", 0.0): 1.0, ("", 0.0): 2.0}
