"""Logistic regression: probabilities, reloads, tuning grid, holdout quality."""

import tempfile

from lexiclass.operators import logistic
from lexiclass.plans import lr_jobs


def test_saved_model_scores_the_same(spark, sf0001):
    model_dir = tempfile.mkdtemp(prefix="lr-")
    coefficients = lr_jobs.lr_train(spark, sf0001, model_dir)
    n_classes = coefficients.select("label").distinct().count()
    assert coefficients.count() == n_classes * 1000
    first = lr_jobs.lr_predict(spark, sf0001, model_dir)
    second = lr_jobs.lr_predict(spark, sf0001, model_dir)
    assert first.exceptAll(second).count() == 0
    rows = first.collect()
    for r in rows:
        assert len(r["probability"]) == n_classes
        assert abs(sum(r["probability"]) - 1.0) < 1e-9
    labels = sorted(r["label"] for r in coefficients.select("label").distinct().collect())
    for r in rows:
        best = max(range(n_classes), key=lambda i: (r["probability"][i], -i))
        assert r["prediction"] == labels[best]


def test_tuning_grid_has_one_best(spark, sf001):
    metrics = lr_jobs.cross_validate(spark, sf001, tempfile.mkdtemp(prefix="cv-"))
    rows = metrics.collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["avg_auc"] == max(r["avg_auc"] for r in rows)
    assert {(r["num_features"], r["reg_param"]) for r in rows} == {
        (f, g) for f in (50000, 10000, 5000) for g in (0.01, 0.1, 1.0)}


def test_tuning_runs_when_folds_lack_a_class(spark, sf0001):
    rows = lr_jobs.cross_validate(spark, sf0001, tempfile.mkdtemp(prefix="cv-")).collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1


def test_search_fits_on_features_hashed_beforehand(spark, monkeypatch):
    given, fit = [], logistic.CrossValidator.fit
    monkeypatch.setattr(logistic.CrossValidator, "fit", lambda self, data: given.append(data.columns) or fit(self, data))
    rows = [(f"{'good' if i % 2 else 'bad'} w{i % 7}", float(i % 2), i % 3) for i in range(60)]
    train = spark.createDataFrame(rows, "text string, target double, fold int")
    found = logistic.cross_validate(spark, train, grid_features=(500, 100), grid_reg=(0.01, 1.0))
    assert given == [["features_500", "features_100", "target", "fold"]]
    assert [tuple(r) for r in found.metrics.collect()] == [
        (500, 0.01, 1.0, True), (500, 1.0, 1.0, False), (100, 0.01, 1.0, False), (100, 1.0, 1.0, False)]
    scored = logistic.binary_probability(found.model, train, ("target",)).collect()
    assert all(r["prediction"] == r["target"] for r in scored)


def test_words_are_counted_once_for_fit_and_scores(spark, tmp_path, monkeypatch):
    given, predict = [], logistic.predict_classes
    monkeypatch.setattr(logistic, "predict_classes", lambda m, c, df: given.append(df.columns) or predict(m, c, df))
    monkeypatch.setattr(lr_jobs, "scratch_path", lambda spark, name: f"{tmp_path}/{name}")
    values = [f"{i % 3}|||{'red green blue'.split()[i % 3]} w{i % 5}" for i in range(60)] + ["none|||Red", "1|||", "red"]
    spark.createDataFrame([(i, "out", v) for i, v in enumerate(values)], "line_id long, file string, value string") \
        .write.parquet(f"{tmp_path}/labeled_lines.parquet")
    fitted = lr_jobs.lr_predict(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert given == [["doc_id", "features"]]
    assert [r["doc_id"] for r in fitted] == list(range(63))
    assert [r["prediction"] for r in fitted[:61]] == [float(i % 3) for i in range(60)] + [0.0]
    assert fitted == lr_jobs.lr_predict(spark, str(tmp_path), f"{tmp_path}/lr_model").orderBy("doc_id").collect()
