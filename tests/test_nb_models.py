"""Tuning, explaining, calibrating and updating Naive Bayes models."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lexiclass.functions.text import with_ngram_buckets
from lexiclass.operators import naive_bayes as nb
from lexiclass.operators import nb_tuning
from lexiclass.plans import nb_models, nb_reports
from lexiclass.streaming.model_updates import FollowingModel, update_nb_model

DAY = dt.datetime(2026, 3, 2)


def word(rng):
    return "".join(rng.choice("aeioklmnrst") for _ in range(3))


def test_shared_counts_give_the_hits_of_separate_fits(spark, monkeypatch):
    rng = random.Random(1)
    # Class 9 has one document, so its fold's model doesn't know it.
    rows = [(i % 3, float(i % 4), [rng.randrange(40) // (1 + i % 4) for _ in range(rng.randrange(12))])
            for i in range(120)] + [(1, 9.0, [1, 2])]
    docs = spark.createDataFrame(rows, "fold int, label double, buckets array<int>")
    settings = [(40, 0.1), (20, 1.0), (10, 10.0)]
    monkeypatch.setattr(nb_tuning, "TERMS_AT_ONCE", 50)
    found = {r.setting: (r.n_docs, r.n_correct) for r in nb_tuning.cross_validated_hits(docs, 3, settings).collect()}
    for at, (v, smoothing) in enumerate(settings):
        own, hits = docs.withColumn("buckets", F.transform("buckets", lambda b: b % v)), 0
        for fold in range(3):
            scorer = nb.fit(own.where(F.col("fold") != fold), v, smoothing)
            scored = nb.with_scores(own.where(F.col("fold") == fold), scorer)
            hits += scored.where(scorer.class_at(nb.best_class("scores")) == F.col("label")).count()
        assert found[at] == (121, hits)


def test_tuning_saves_the_best_model(spark, sf0001, tmp_path):
    rows = nb_models.nb_tune(spark, sf0001, str(tmp_path)).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 9 and len(best) == 1 and best[0].n_correct == max(r.n_correct for r in rows)
    assert nb.load(spark, f"{tmp_path}/model").num_features == best[0].num_features


def test_weights_add_up_to_the_difference_of_the_scores(spark):
    train = with_ngram_buckets(spark.createDataFrame(
        [(1.0, "red apples and pears"), (1.0, "red cherries"), (2.0, "fast cars and red trains")],
        "label double, text string"), "text", 50)
    docs = with_ngram_buckets(spark.createDataFrame(
        [(7, "test", 2.0, 1.0, "red red apples, slow trains"), (8, "test", 1.0, 2.0, "")],
        "doc_id long, dataset string, label double, prediction double, source string"), "source", 50)
    classes, counts = nb.fit_tables(train, 50)
    weights = nb_models.term_weights(docs, classes, counts, 50).collect()
    assert {(r.term, r.n) for r in weights} == {
        ("red", 2), ("red red", 1), ("red apples", 1), ("apples", 1), ("apples slow", 1), ("slow", 1),
        ("slow trains", 1), ("trains", 1)}
    scores = {r["class"]: r.score for r in nb.score_by_join(docs, classes, counts, 50).where("doc_id = 7").collect()}
    priors = {r["class"]: r.log_prior for r in classes.collect()}
    assert sum(r.weight for r in weights) + priors[1.0] - priors[2.0] == pytest.approx(scores[1.0] - scores[2.0])
    top = nb_models.explained_terms(docs, classes, counts, 50, n_terms=2).orderBy("rank").collect()
    heaviest = sorted((-round(r.weight, 6), r.term) for r in weights if round(r.weight, 6) > 0)[:2]
    assert [(-r.weight, r.term) for r in top] == heaviest and [r["rank"] for r in top] == [1, 2]


def test_explained_documents_are_the_misses(spark, sf0001):
    predicted = nb_reports.nb_predict(spark, sf0001).where("prediction != label")
    explained = nb_models.explain_misses(spark, sf0001)
    assert explained.join(predicted, ["doc_id", "dataset", "label", "prediction"], "left_anti").count() == 0
    assert explained.count() > 0 and explained.where("weight <= 0 OR rank > 5").count() == 0


def nearest_rising(pairs):
    """Pool adjacent violators by hand: margin -> value."""
    blocks = []
    for margin in sorted({m for m, _ in pairs}):
        hits = [h for m, h in pairs if m == margin]
        blocks.append([[margin], sum(hits), len(hits)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {m: hits / n for margins, hits, n in blocks for m in margins}


def test_confidence_is_the_nearest_rising_function(spark):
    rng = random.Random(2)
    pairs = [(m := rng.randrange(20) / 4, float(rng.random() < m / 5)) for _ in range(200)]
    outcomes = spark.createDataFrame(pairs, "margin double, hit double")
    calibration = nb_models.fit_calibration(outcomes)
    expected = nearest_rising(pairs)
    asked = [-1.0, 99.0, 0.3, 2.6, *expected]
    found = nb_models.with_confidence(spark.createDataFrame([(m,) for m in asked], "margin double"), calibration)
    for row in found.collect():
        below = [m for m in expected if m <= row.margin]
        assert row.confidence == pytest.approx(expected[max(below) if below else min(expected)])
    assert nb_models.with_confidence(outcomes, None).where("confidence IS NOT NULL").count() == 0


def test_saved_calibration_serves_other_texts(spark, sf0001, tmp_path):
    jobs = nb_models.calibrated_confidence(spark, sf0001, str(tmp_path))
    lines = spark.read.parquet(f"{sf0001}/labeled_lines.parquet").select(
        F.col("line_id").alias("doc_id"), F.substring_index("value", "|||", -1).alias("text"), "value")
    plain = lines.where(F.size(F.split("value", "[|]{3}")) == 2)
    again = nb_models.classify_with_confidence(spark, str(tmp_path), plain).select("doc_id", "prediction", "margin", "confidence")
    both = jobs.join(again.withColumnRenamed("confidence", "again"), ["doc_id", "prediction", "margin"])
    assert both.count() > 0 and both.where("confidence != again").count() == 0


@pytest.fixture
def posts_dir(spark, tmp_path):
    """Made-up lines, posts and class names."""
    rng = random.Random(4)

    def text():
        return " ".join(word(rng) for _ in range(6))

    folder = str(tmp_path / "data")
    lines = [(i, "out", f"{i % 3}|||{text()}") for i in range(30)]
    spark.createDataFrame(lines, "line_id long, file string, value string").write.parquet(f"{folder}/labeled_lines.parquet")
    spark.createDataFrame([(0, "a"), (1, "b"), (1, "b"), (2, "c"), (3, "c")], "label long, category string"
                          ).write.parquet(f"{folder}/label_index.parquet")
    posts = [(i, DAY + dt.timedelta(minutes=i), DAY + dt.timedelta(hours=i), None, None if i == 5 else text())
             for i in range(40)]
    schema = "post_id long, posted_at timestamp, received_at timestamp, subject string, body string"
    spark.createDataFrame(posts[:30] + posts[:4], schema).write.parquet(f"{folder}/post_stream.parquet")
    return folder, spark.createDataFrame(posts[30:], schema)


def label_rows(rng, n):
    names = ["a", " A ", "b", "c", "spam", None]
    return [(rng.randrange(45), rng.choice(names), DAY + dt.timedelta(days=rng.randrange(30)), "mod-01") for _ in range(n)]


LABELS = "post_id long, category string, labeled_at timestamp, labeler string"


def fresh_fit(spark, folder):
    """Bucket counts of a fit on the lines and on every post with a usable label."""
    rows = spark.read.parquet(f"{folder}/post_labels*.parquet").collect()
    current = {}
    for r in rows:
        name = r.category.strip().lower() if r.category else None
        key = (-r.labeled_at.timestamp(), name is None, name or "")
        current[r.post_id] = min(current.get(r.post_id, key), key)
    numbers = {"a": 0.0, "b": 1.0}
    bodies = {r.post_id: r.body or "" for r in spark.read.parquet(f"{folder}/post_stream.parquet").collect()}
    posts = [(numbers[name], bodies[i]) for i, (_, _, name) in current.items() if name in numbers and i in bodies]
    lines = nb_reports.usable_documents(spark.read.parquet(f"{folder}/labeled_lines.parquet")).select("label", "buckets")
    docs = with_ngram_buckets(spark.createDataFrame(posts, "label double, text string"), "text", 10000)
    classes, counts = nb.fit_tables(lines.unionByName(docs.select("label", "buckets")))
    return rounded(classes), rounded(counts)


def rounded(table):
    return sorted(tuple(round(v, 9) for v in row) for row in table.collect())


def test_updated_model_equals_a_fresh_fit(spark, posts_dir, tmp_path):
    folder, later_posts = posts_dir
    rng = random.Random(6)
    out = str(tmp_path / "model")
    for part in range(3):
        name = f"{folder}/post_labels{part or ''}.parquet"
        spark.createDataFrame(label_rows(rng, 40), LABELS).coalesce(1).write.parquet(name)
        if part == 2:
            # These posts arrive after their first labels.
            later_posts.write.mode("append").parquet(f"{folder}/post_stream.parquet")
        counts = update_nb_model(spark, folder, out)
        assert (rounded(FollowingModel(spark, folder, out).model()[0]), rounded(counts)) == fresh_fit(spark, folder)
    assert rounded(update_nb_model(spark, folder, out)) == fresh_fit(spark, folder)[1]


def test_a_repeated_update_counts_once(spark, posts_dir, tmp_path):
    folder, _ = posts_dir
    model = FollowingModel(spark, folder, str(tmp_path / "model"))
    model.start()
    rng = random.Random(7)
    batches = [spark.createDataFrame(label_rows(rng, 30), LABELS) for _ in range(2)]
    model.update(batches[0], 0)
    model.update(batches[1], 1)
    once = rounded(model.model()[1])
    model.start()
    model.update(batches[1], 1)
    assert rounded(model.model()[1]) == once


def test_join_scoring_gives_the_same_report(spark, sf0001, tmp_path):
    usual = nb_reports.nb_evaluate(spark, sf0001, f"{tmp_path}/a").collect()
    joined = nb_reports.nb_evaluate(spark, sf0001, f"{tmp_path}/b", many_classes=True).collect()
    assert sorted(map(tuple, usual)) == sorted(map(tuple, joined))


def test_report_on_more_classes_than_a_broadcast_model_holds(spark, tmp_path):
    lines = [f"{i % 1100}|||class{i % 1100}x word{i % 7}" for i in range(3300)]
    for name in ("input", "validation"):
        (tmp_path / f"{name}.txt").write_text("\n".join(lines))
    paths = f"{tmp_path}/input.txt", f"{tmp_path}/validation.txt"
    with pytest.raises(ValueError, match="exceed"):
        nb_reports.nb_evaluate_files(spark, *paths, f"{tmp_path}/a")
    report = nb_reports.nb_evaluate_files(spark, *paths, f"{tmp_path}/b", many_classes=True)
    assert report.columns == ["dataset", "outcome", "confidence", "n"]
