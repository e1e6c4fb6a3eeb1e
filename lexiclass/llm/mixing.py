"""Mixing documents so that every domain gets its share of the tokens.

Which domain a document belongs to is a matter of degree: a classifier trained
on labelled documents gives its probabilities. Each document then gets a rate,
the expected number of times it is used. The rates are the nonnegative least-
squares fit of the expected tokens per domain to the targets, found by
projected gradient steps from the rate 1: every step is one distributed sum
over all documents, and only one number per domain returns from it.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lexiclass.llm.storage import saved
from lexiclass.llm.subwords import TRAINING_DOCUMENTS, TextClassifier, fit_classifier, text_scorer
from lexiclass.llm.tokens import encoder, rank_table
from lexiclass.sources.tables import DOCUMENTS, read_table

# The classifier learns from about this many documents of a domain at least, or
# from all that it has.
LEAST_OF_A_DOMAIN = 100
# Without given targets, a domain's share is its natural share to this power,
# scaled to sum to 1: rare domains gain, common ones lose.
SHARE_POWER = 0.7
# Steps end when no domain is further from its target than this part of it, or
# of the largest target where its own is 0.
TOLERANCE = 0.002
OVERLAP_MARGIN = 0.01
MOST_STEPS = 200


@dataclass
class MixingFit:
    """Gradient steps that turn a document's domain probabilities into its rate."""

    classes: list
    targets: np.ndarray
    totals: np.ndarray
    steps: list[np.ndarray] = field(default_factory=list)


def measure_documents(docs: DataFrame, model: TextClassifier, text: str = "text",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Add n_tokens and domain_shares (probability per domain) to every row."""
    ranks = rank_table(tokenizer_dir)
    kept = docs.drop("n_tokens", "domain_shares")

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, score = encoder(ranks), text_scorer(model)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(encode(t)) for t in texts], pa.int64()),
                 pa.array(list(score(texts)), pa.list_(pa.float64()))],
                [*batch.schema.names, "n_tokens", "domain_shares"])

    return kept.mapInArrow(measures, StructType([
        *kept.schema.fields, StructField("n_tokens", LongType()),
        StructField("domain_shares", ArrayType(DoubleType()))]))


def apply_steps(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after accelerated projected gradient steps from the rate 1."""
    before = rates = np.ones(len(shares))
    for k, step in enumerate(steps):
        ahead = rates + k / (k + 3) * (rates - before)
        before, rates = rates, np.maximum(0, ahead - shares @ step)
    return rates


def looked_ahead(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """The point at which the next accelerated step takes its gradient."""
    k = len(steps)
    rates = apply_steps(shares, steps)
    return rates + k / (k + 3) * (rates - apply_steps(shares, steps[:-1]))


def domain_sums(measured: DataFrame, n_domains: int, weigh) -> np.ndarray:
    """Sum ``weigh(tokens, shares)``, an array per document, over all documents."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            shares = batch.column(1).flatten().to_numpy().reshape(-1, n_domains)
            total = total + weigh(batch.column(0).to_numpy().astype(float), shares)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    rows = (measured.select("n_tokens", "domain_shares").mapInArrow(partial, "sums array<double>")
            .select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect())
    return np.array([row[1] for row in rows])


def fit_mixing(measured: DataFrame, classes: list, targets: dict | None = None) -> MixingFit:
    """Find the steps whose rates match the expected tokens to the targets.

    ``targets`` maps domains to weights; the corpus keeps its total of tokens.
    Domains without any text keep a total of 0. Documents without tokens, or a
    corpus without any, keep the rate 1. A warning names the domains whose
    targets are not met when the steps run out.
    """
    n = len(classes)
    sums = domain_sums(measured, n, lambda t, p: np.vstack([t @ p, (p * t[:, None]).T @ p])) if n else []
    if not len(sums) or not sums[:n].sum():
        return MixingFit(classes, np.zeros(n), np.zeros(n))
    natural, overlap = sums[:n], sums[n:].reshape(n, n)
    weights = natural ** SHARE_POWER if targets is None else np.array(
        [float(targets.get(c, 0)) for c in classes])
    goal = natural.sum() * weights / weights.sum()
    # A step undoes how the domains overlap, so rare ones near their targets as
    # fast as common ones. The part added to the diagonal bounds its length.
    scale = np.linalg.pinv(overlap + OVERLAP_MARGIN * np.diag(np.diag(overlap)), hermitian=True)
    allowed = TOLERANCE * np.where(goal > 0, goal, goal.max())
    fit, ahead = MixingFit(classes, goal, natural), natural
    while (missed := np.abs(fit.totals - goal) > allowed).any() and len(fit.steps) < MOST_STEPS:
        fit.steps.append(scale @ (ahead - goal))
        steps = fit.steps

        def both(t: np.ndarray, p: np.ndarray) -> np.ndarray:
            return np.vstack([(t * apply_steps(p, steps)) @ p, (t * looked_ahead(p, steps)) @ p])

        fit.totals, ahead = domain_sums(measured, n, both).reshape(2, n)
    if missed.any():
        warnings.warn(f"After {MOST_STEPS} steps these domains miss their targets (domain, tokens, target): " + ", ".join(
            f"({classes[d]}, {fit.totals[d]:.0f}, {goal[d]:.0f})" for d in np.flatnonzero(missed)))
    return fit


def with_rates(measured: DataFrame, fit: MixingFit) -> DataFrame:
    """Replace domain_shares by the rate of every document."""
    kept = measured.drop("rate")

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("domain_shares")
            shares = batch.column(at).flatten().to_numpy().reshape(batch.num_rows, len(fit.classes))
            yield batch.set_column(at, "rate", pa.array(apply_steps(shares, fit.steps)))

    return kept.mapInArrow(rates, StructType([
        StructField("rate", DoubleType()) if f.name == "domain_shares" else f
        for f in kept.schema.fields]))


def copies(rate: str = "rate", doc_id: str = "doc_id") -> Column:
    """How often a document is used: its rate, rounded up or down by a hash.

    The hash falls below a rate's fraction in just that fraction of the
    documents, so the expected number equals the rate.
    """
    fraction = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(F.col(rate) + fraction).cast("int")


def domain_classifier(docs: DataFrame, domain: str) -> TextClassifier:
    """Learn every domain that any document names, from a bounded sample of each.

    Rare domains are sampled more densely than common ones, so the constants of
    the model are set back to the shares that the domains have among all rows.
    """
    named = docs.where(F.col(domain).isNotNull())
    counts = named.groupBy(F.col(domain).alias("label")).count().collect()
    share = TRAINING_DOCUMENTS / max(sum(row["count"] for row in counts), 1)
    rates = {row["label"]: min(1.0, max(share, LEAST_OF_A_DOMAIN / row["count"])) for row in counts}
    label = StructField("label", docs.schema[domain].dataType)
    chosen = docs.sparkSession.createDataFrame(
        list(rates.items()), StructType([label, StructField("sampled", DoubleType())]))
    # The text takes part in the hash, as ids can be null or repeat.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_000)) / 1_000_000_000
    sample = (named.select("text", F.col(domain).alias("label"), place.alias("place"))
              .join(F.broadcast(chosen), "label").where("place < sampled").select("text", "label"))
    model = fit_classifier(sample)
    return replace(model, bias=model.bias - np.log([rates[c] for c in model.classes]))


def mix_documents(docs: DataFrame, domain: str = "lang", targets: dict | None = None) -> DataFrame:
    """Repeat and leave out documents so that the domains meet their targets.

    Returns the columns of ``docs``, every document as often as its rate says.
    """
    model = domain_classifier(docs, domain)
    # Own columns step aside, so none is taken for a measure of the same name.
    own = docs.toDF(*(f"_{name}" for name in docs.columns))
    measured = saved(measure_documents(own, model, "_text"), "mixing")
    rated = with_rates(measured, fit_mixing(measured, model.classes, targets))
    return (rated.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies(doc_id="_doc_id"))))
            .select(own.columns).toDF(*docs.columns))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that balance the languages: doc_id, n_tokens, rate and copies."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text", "lang")
    model = domain_classifier(docs, "lang")
    measured = saved(measure_documents(docs, model).select("doc_id", "n_tokens", "domain_shares"),
                     "mixing")
    return (with_rates(measured, fit_mixing(measured, model.classes))
            .select("doc_id", "n_tokens", "rate", copies().alias("copies")))
