"""Per-document ranking of class scores: shares, top-k, threshold, outcomes.

Each document carries its K class scores as one array, so every step here
is an array expression evaluated inside the row: no window, no shuffle, and
no group that could grow with the data. Candidates are arrays of
``struct<idx:int, score:double, share:double>`` where ``idx`` is the class
position in ascending class order.

Lambda bodies refer only to their own variables and literals; values they
need (the document total, the true class) are zipped into the array first.
A column referenced inside a lambda may be inlined by the optimizer and
would then be recomputed for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 3
DEFAULT_THRESHOLD = 0.32

_CANDIDATE = "struct<idx:int,score:double,share:double>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shares(scores: Column | str) -> Column:
    """Each score as a percentage of the document's total: score / (total / 100).

    Null where the total is 0. Scores are negative log values, so the best
    class has the smallest share; a share is not a probability.
    """
    s = _col(scores)
    total = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x)
    return F.zip_with(s, F.array_repeat(total, F.size(s)),
                      lambda x, t: F.try_divide(x, t / 100))


def candidates(scores: Column | str, share_arr: Column | str) -> Column:
    """All classes as candidates, in class order."""
    pairs = F.zip_with(_col(scores), _col(share_arr),
                       lambda x, y: F.struct(x.alias("score"), y.alias("share")))
    return F.transform(pairs, lambda p, i: F.struct(
        i.cast("int").alias("idx"), p["score"].alias("score"), p["share"].alias("share")))


def best_first(cands: Column) -> Column:
    """Sort candidates by score descending, then by class ascending."""
    keyed = F.transform(cands, lambda c: F.struct((-c["score"]).alias("key"),
                                                  c["idx"].alias("idx"), c.alias("cand")))
    return F.transform(F.array_sort(keyed), lambda e: e["cand"])


def top_k_candidates(scores: Column | str, share_arr: Column | str, k: int = DEFAULT_K) -> Column:
    """The k best classes by score descending, ties by lower class."""
    return F.slice(best_first(candidates(scores, share_arr)), 1, k)


def bounded_set_candidates(scores: Column | str, share_arr: Column | str,
                           k: int = DEFAULT_K) -> Column:
    """Candidates of a bounded set that evicts its worst entry before comparing.

    Taking classes in ascending order, it keeps the k-1 highest distinct
    scores among all classes but the last (an equal score keeps only the
    lowest class), then the last class unless its score equals a kept one.
    Returned best first.
    """
    s = _col(scores)
    n = F.size(s)
    cands = candidates(s, share_arr)
    head = best_first(F.slice(cands, 1, F.greatest(n - 1, F.lit(0))))
    previous = F.concat(F.array(F.lit(None).cast(_CANDIDATE)),
                        F.slice(head, 1, F.greatest(F.size(head) - 1, F.lit(0))))
    distinct_head = F.transform(
        F.filter(F.zip_with(head, previous, lambda c, p: F.struct(
            c.alias("c"), (p.isNull() | (c["score"] != p["score"])).alias("first"))),
            lambda z: z["c"].isNotNull() & z["first"]),
        lambda z: z["c"])
    kept = F.slice(distinct_head, 1, max(k - 1, 0)) if k > 1 else \
        F.array().cast(f"array<{_CANDIDATE}>")
    last = F.element_at(cands, -1)
    clash = F.array_contains(F.transform(kept, lambda c: c["score"]), last["score"])
    chosen = F.when(clash, kept).otherwise(F.concat(kept, F.array(last)))
    return F.when(n == 0, F.array().cast(f"array<{_CANDIDATE}>")).otherwise(best_first(chosen))


def above_threshold(cands: Column | str, threshold: float | None = DEFAULT_THRESHOLD,
                    order: str = "score") -> Column:
    """Candidates whose share is strictly above ``threshold``, re-ranked.

    Adds ``confidence``: the share, or the raw score when ``threshold`` is
    None (then every candidate survives). ``order='score'`` keeps the best
    class first; ``order='share'`` walks the largest share first, which is
    the least likely class.
    """
    c = _col(cands)
    if threshold is None:
        kept = F.transform(c, lambda x: x.withField("confidence", x["score"]))
    else:
        kept = F.transform(F.filter(c, lambda x: F.coalesce(x["share"] > threshold, F.lit(False))),
                           lambda x: x.withField("confidence", x["share"]))
    if order == "share":
        keyed = F.transform(kept, lambda x: F.struct((-x["share"]).alias("key"),
                                                     x["idx"].alias("idx"), x.alias("cand")))
        kept = F.transform(F.array_sort(keyed), lambda e: e["cand"])
    elif order != "score":
        raise ValueError("order must be 'score' or 'share'")
    return kept


def walk_outcomes(kept: Column | str, label_index: Column | str) -> Column:
    """Mark candidates in rank order: FP for a wrong class, TP for the true one.

    The walk stops at the true class, so at most one TP is emitted and it is
    last. Returns array<struct<rank, idx, outcome, confidence>>.
    """
    k = _col(kept)
    hit = F.array_position(F.transform(k, lambda x: x["idx"]), _col(label_index))
    walked = F.when(hit > 0, F.slice(k, 1, hit)).otherwise(k)
    marked = F.zip_with(walked, F.array_repeat(hit, F.size(walked)),
                        lambda x, h: F.struct(x.alias("c"), h.alias("h")))
    return F.transform(marked, lambda z, i: F.struct(
        (i + 1).cast("int").alias("rank"), z["c"]["idx"].alias("idx"),
        F.when(i + 1 == z["h"], F.lit("TP")).otherwise(F.lit("FP")).alias("outcome"),
        z["c"]["confidence"].alias("confidence")))


def explode_ranked(df: DataFrame, cands_col: str, keep: tuple[str, ...], fields: list[str]) -> DataFrame:
    """One row per array element with its 1-based ``rank``.

    ``posexplode_outer`` plus a filter on its output: a plain explode would
    let the optimizer push a size filter, with the whole array expression
    inlined, below the projection that computes the array.
    """
    return (df.select(*keep, F.posexplode_outer(cands_col).alias("_pos", "_c"))
              .where(F.col("_c").isNotNull())
              .select(*keep, (F.col("_pos") + 1).cast("int").alias("rank"),
                      *[F.col("_c")[f].alias(f) for f in fields]))


def confidence_bucket(confidence: Column | str, decimals: int = 2) -> Column:
    """Confidence rounded half away from zero, as decimal(9, decimals)."""
    return F.round(_col(confidence), decimals).cast(f"decimal(9,{decimals})")
