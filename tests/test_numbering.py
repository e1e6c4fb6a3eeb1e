"""Row numbers of large groups, and the files split by them."""

from collections import defaultdict
from hashlib import md5

from pyspark.sql import functions as F

from lexiclass.operators.lines import parse_labeled_lines
from lexiclass.operators.numbering import number_rows
from lexiclass.plans import nb_reports, training_files
from lexiclass.sources.tables import labeled_lines


def test_a_group_with_most_rows_is_numbered_in_order(spark):
    rows = [("big" if i % 9 else None, i % 5, i) for i in range(3000)] + [("one", 1, 1)]
    found = number_rows(spark.createDataFrame(rows, "g string, a int, b int").repartition(7), "g", ["a", "b"])
    groups = defaultdict(list)
    for r in found.collect():
        groups[r.g].append((r.a, r.b, r["rank"]))
    assert len(groups) == 3 and sum(map(len, groups.values())) == len(rows)
    for own in groups.values():
        assert [rank for _, _, rank in sorted(own)] == list(range(1, len(own) + 1))
    assert number_rows(found.drop("rank").limit(0), "g", ["a"]).count() == 0


def test_training_files_have_exact_sizes_and_share_no_text(spark, sf001, tmp_path):
    found = {r.doc_id: (r.label, r.file) for r in training_files.make_training_files(spark, sf001, str(tmp_path)).collect()}
    lines = parse_labeled_lines(labeled_lines(spark, sf001, ["out"])).orderBy("doc_id").collect()
    owner, texts = {}, defaultdict(list)
    for line in lines:
        if line.text not in owner:
            owner[line.text] = line.label
            texts[line.label].append(line.text)
    file_of = {}
    for own in texts.values():
        own.sort(key=lambda text: md5(b"42:" + text.encode()).hexdigest())
        for i, text in enumerate(own):
            file_of[text] = "input" if i < (7 * len(own) + 5) // 10 else "validation"
    assert found == {line.doc_id: (line.label, file_of[line.text]) for line in lines}
    files = [f"{tmp_path}/files/file={name}" for name in ("input", "validation")]
    written = spark.read.text(files)
    assert written.where(F.col("value").contains("|||")).count() == len(lines)
    assert nb_reports.nb_evaluate_files(spark, *files, f"{tmp_path}/report").count() > 0
