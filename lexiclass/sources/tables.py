"""Loading the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder.
Scans are lazy: Catalyst prunes columns and pushes filters (such as the
``file`` of labeled lines) into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LABELED_LINES = "labeled_lines"
LABEL_INDEX = "label_index"
CORPUS_FILES = "corpus_files"
POST_STREAM = "post_stream"
POST_LABELS = "post_labels"
DOCUMENTS = "documents"
DOCUMENT_LABELS = "labels"

INPUT_PARTITIONS = "spark.lexiclass.inputPartitions"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, read lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet.

    Any other failure is raised: taking it for an empty table would let the
    next merge replace everything that is stored.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def labeled_lines(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Rows (line_id, file, value), optionally only some files."""
    df = read_table(spark, data_dir, LABELED_LINES)
    if files is not None:
        df = df.where(df["file"].isin(files))
    return df


def spread(df: DataFrame) -> DataFrame:
    """Deal an input out evenly, so that CPU-bound work on it uses every core.

    A scan has at most one task with rows per Parquet row group, however large
    the group. Spark chooses the number of partitions from the size of the rows
    and the cores, unless INPUT_PARTITIONS names one.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df.hint("rebalance")
