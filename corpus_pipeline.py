"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables. ``run`` applies them in order and stores every
result in the shared scratch folder, so a stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.line_templates import drop_template_lines
from lexiclass.llm.mixing import mix_documents
from lexiclass.llm.packing import pack_documents
from lexiclass.llm.quality import GOOD_SCORE, fit_quality_model, score_quality
from lexiclass.llm.shingle_join import link_documents
from lexiclass.llm.storage import saved
from lexiclass.sources.tables import DOCUMENT_LABELS, DOCUMENTS, read_table

# Two documents are near duplicates from this similarity of their sets of
# five-word shingles on.
NEAR_DUPLICATE_WORDS = 5
NEAR_DUPLICATE_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, read_table(spark, data_dir, DOCUMENT_LABELS))
    scored = score_quality(docs, model, into="quality_score")
    return scored.where(F.col("quality_score") >= GOOD_SCORE).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove template lines that recur across documents; every document stays."""
    return (drop_template_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the first stored, of every group of near duplicates.

    Rows are numbered for this, so rows of equal or no id are told apart.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"),
                             F.struct(*docs.columns).alias("document")), "numbered")
    linked = link_documents(rows.select(F.col("row").alias("doc_id"), "document.text"),
                            NEAR_DUPLICATE_WORDS, NEAR_DUPLICATE_PERCENT)
    first = linked.where("component_id = doc_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until the languages have their target shares."""
    return mix_documents(docs, "lang")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; returns the packed pieces."""
    result = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES:
        result = saved(stage(spark, result, data_dir), name.replace(" ", "-"))
    return result
