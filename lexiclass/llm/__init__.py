"""Preparing text corpora for language-model training.

Deduplication of repeated passages, lines, documents and vectors, quality
scoring, source mixing, token counts, sequence packing and chat formatting.
Each operator takes DataFrames and returns DataFrames; the modules also hold
the job that applies the operator to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in the Python workers travel with the job, so a cluster
# needs no copy of this package on its executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
