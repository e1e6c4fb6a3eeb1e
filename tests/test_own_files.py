"""From a folder tree and text files to reports, with made-up posts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lexiclass.plans import corpus_jobs, lr_jobs, nb_reports


def test_from_folder_tree_to_report_and_saved_models(spark):
    work = tempfile.mkdtemp(prefix="own-files-")
    for category, word in (("g.boats", "sail"), ("g.trains", "rail")):
        os.makedirs(f"{work}/tree/{category}")
        for i in range(20):
            with open(f"{work}/tree/{category}/{i}", "w") as f:
                f.write(f"{word} number {i}\n{word} again")
    assert corpus_jobs.prepare_corpus_folder(spark, f"{work}/tree", f"{work}/corpus").count() == 40
    lines = f"{work}/corpus/lines"
    report = nb_reports.nb_evaluate_files(spark, lines, lines, f"{work}/report").collect()
    assert sum(r.n for r in report if (r.dataset, r.outcome) == ("validation", "TP")) == 40

    with open(f"{work}/new.txt", "w") as f:
        f.write("x|||a rail\n1|||\n2|||sail\nno label\n")
    nb_reports.train_on_file(spark, lines, f"{work}/model")
    found = nb_reports.classify_file(spark, f"{work}/model", f"{work}/new.txt", f"{work}/found").orderBy("doc_id")
    assert [(r.text, r.prediction) for r in found.collect()] == [("a rail", 2.0), ("", 1.0), ("sail", 1.0), ("", 1.0)]
    assert lr_jobs.lr_train_file(spark, lines, f"{work}/lr").count() == 2000


def test_suspect_labels_lead_the_given_ones(spark, sf0001, monkeypatch):
    rows = nb_reports.suspect_labels(spark, sf0001)
    assert rows.count() > 0 and rows.where("margin < 0 OR label = suggested").count() == 0
    # A planted wrong label: the same text filed elsewhere is suspected there.
    planted = tempfile.mkdtemp(prefix="planted-")
    values = [f"{c}|||{w} {w} {i}" for c, w in ((1, "sail"), (2, "rail")) for i in range(30)] + ["2|||sail sail sail"]
    (spark.createDataFrame(list(enumerate(values)), "line_id long, value string").withColumn("file", F.lit("out"))
     .write.parquet(f"{planted}/labeled_lines.parquet"))
    given, fit = [], nb_reports.fit_and_score
    monkeypatch.setattr(nb_reports, "fit_and_score", lambda train, own: given.append(train.count()) or fit(train, own))
    found = nb_reports.suspect_labels(spark, planted)
    assert [(r.doc_id, r.suggested) for r in found.collect()] == [(60, 1.0)]
    assert given == [4, 4, 4]  # a fit reads a row per class and other fold, not the lines again
    # The model runs in the projection alone; a filter that repeats it would score each line twice.
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("UDF(" in step for step in plan) and not any("Filter" in step and "UDF(" in step for step in plan)


def test_lines_of_one_text_have_no_other_fold_to_learn_from(spark, tmp_path):
    (spark.createDataFrame([(i, "out", "1|||same text") for i in range(3)], "line_id long, file string, value string")
     .write.parquet(f"{tmp_path}/labeled_lines.parquet"))
    with pytest.raises(ValueError, match="at least one training document"):
        nb_reports.suspect_labels(spark, str(tmp_path))
