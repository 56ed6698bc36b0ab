"""Quality classifier: held-out accuracy, and defined scores for odd input."""

from starmart.llm.quality_classifier import document_quality_scores, fit_quality, score_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = document_quality_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scores.join(labels, "doc_id").selectExpr("avg(double(predicted = quality)) as share", "count(*) n").head()
    assert right.n > 50 and right.share > 0.93


def fitted(spark, rows):
    """A model fitted on (text, label) rows."""
    numbered = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, label int")
    return fit_quality(numbered.select("doc_id", "text"), numbered.select("doc_id", "label"))


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts: symbol noise stands for bad quality.
    good, bad = [(f"plain words number {i} here", 1) for i in range(30)], [(f"### $$$ {i} %%% &&&", 0) for i in range(30)]
    docs = spark.createDataFrame([(1, "plain words again", 9.0), (2, "%%% ### $$$", None), (3, None, 1.0), (None, "", 1.0),
                                  (4, "x " * 50000, 0.0), (4, "x " * 50000, 0.0)], "doc_id long, text string, score double")
    model = fitted(spark, good + bad + [(None, 1), ("", 1)])
    out = [(r.doc_id, r.score) for r in score_quality(docs, model).collect()]
    found = dict(out)
    assert len(out) == 6 and found[1] > 0.7 and found[2] < 0.3 and found[3] == found[None]
    for labelled in (good, []):
        one = fitted(spark, labelled)
        assert all(0 <= r.score <= 1 for r in score_quality(docs, one).collect())
    assert score_quality(docs.limit(0), model).count() == 0
