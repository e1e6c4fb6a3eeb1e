"""lexiclass: document classification jobs on Spark.

Labeled corpora become DataFrames, text becomes word and n-gram features,
Naive Bayes and logistic regression models are trained and tuned, and the
likeliest classes of each document are ranked and evaluated, all with
DataFrame expressions and ``pyspark.ml``.
"""
