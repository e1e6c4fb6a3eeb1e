"""The stages from documents to sequences on made-up rows with odd ids and columns."""

import random

import corpus_pipeline
from lexiclass.llm import line_templates, mixing

# Columns named like the operators' own intermediate ones.
ROWS = "doc_id long, text string, lang string, key_a string, rate string, domain_shares string, row string"


def made_up_rows(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(60)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[3] + " end"),
            (6, texts[3]), (7, None), (8, "")]
    return texts, spark.createDataFrame([(i, t, "en", "a", "b", "c", "d") for i, t in rows], ROWS)


def test_one_of_each_group_stays_whatever_its_id(spark):
    texts, docs = made_up_rows(spark)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.text or "").removesuffix(" end") for r in kept.collect())
    assert found == sorted([*texts, "", ""])


def test_columns_with_names_of_intermediate_ones_stay(spark):
    _, docs = made_up_rows(spark)
    for result in (line_templates.drop_template_lines(docs).drop("lines_dropped"), mixing.mix_documents(docs)):
        assert result.columns == docs.columns
        assert {r[3:] for r in result.collect()} == {("a", "b", "c", "d")}
