"""Quality scores on held-out documents, and the estimate of the share of good ones. Made-up texts for the tests."""

from __future__ import annotations

import numpy as np

from shopsight.llm import quality


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.run_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.where("held_out and quality is not null").select("quality", "predicted").collect()
    right = {label: np.mean([r.predicted == label for r in rows if r.quality == label]) for label in (0, 1)}
    assert right[1] > 0.98 and right[0] > 0.8, right


def test_share_of_good_texts():
    rng = np.random.default_rng(5)
    good = rng.normal(0, 1, (3000, 8))
    mixed = np.concatenate([rng.normal(0, 1, (2100, 8)), rng.normal(4, 1, (900, 8))])
    model = quality.fit(good, rng.permutation(mixed))
    assert abs(model.prior - 0.7) < 0.05
    assert np.mean(model.scores(mixed[:2100]) >= 0.5) > 0.95 and np.mean(model.scores(mixed[2100:]) < 0.5) > 0.95


def test_odd_texts(spark):
    rows = [(1, None, "s"), (1, "", "s"), (2, "one two three. " * 30_000, "s"), (None, "\x00 ½ 日本", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = quality.train(docs, docs)
    scores = {r.text: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores.values()) and scores[None] == scores[""]
    assert quality.train(docs.limit(0), docs) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0
