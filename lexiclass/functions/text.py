"""Text analysis as column expressions.

Tokenizing and n-gram building use only Spark SQL functions and run inside the
JVM. Only the hash buckets of whole documents come from a function on Arrow
batches, since folding every character in SQL takes several times as long.
Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's notion of white space: space, tab, LF, VT, FF, CR, U+001C..U+001F and
# the Unicode space, line and paragraph separators except the no-break spaces.
# A word is a maximal run of other characters, cut every 255 code points.
WORD_PATTERN = r"\P{javaWhitespace}{1,255}"

# A possessive "'s" after a letter or mark, unless a letter, mark or digit follows.
POSSESSIVE_PATTERN = r"(?<=[\p{L}\p{M}])'s(?![\p{L}\p{M}\p{Nd}])"

# Word parts: runs of letters and marks, or runs of decimal digits.
PART_PATTERN = r"[\p{L}\p{M}]+|\p{Nd}+"

MASK32 = 4294967296  # 2^32

# Words whose terms are hashed at a time, which bounds a task's memory.
WORDS_AT_ONCE = 1 << 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_words(text: Column | str) -> Column:
    """Lowercased text cut at white space; punctuation stays in the words."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def word_parts(text: Column | str) -> Column:
    """Lowercased word and number parts; punctuation and symbols separate.

    Letters and digits split from each other (``e5430`` gives ``e``, ``5430``)
    and a possessive ``'s`` is dropped.
    """
    lowered = F.regexp_replace(F.lower(_col(text)), POSSESSIVE_PATTERN, "")
    return F.regexp_extract_all(lowered, F.lit(PART_PATTERN), 0)


def pairs_with_next(arr: Column) -> Column:
    """Pairs (x, nxt) of an array; the last element's ``nxt`` is null.

    Lambdas here see only their own variables: a reference to another
    column inside a lambda body can be inlined by the optimizer and then
    re-evaluated for every element.
    """
    following = F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1)))
    return F.zip_with(arr, following, lambda x, nxt: F.struct(x.alias("x"), nxt.alias("nxt")))


def unigrams_and_bigrams(parts: Column | str) -> Column:
    """Interleaved unigrams and bigrams: p1, 'p1 p2', p2, ..., pn.

    n parts give 2n - 1 terms in order; repeats are kept.
    """
    return F.flatten(F.transform(pairs_with_next(_col(parts)), lambda z: F.when(
        z["nxt"].isNull(), F.array(z["x"]))
        .otherwise(F.array(z["x"], F.concat(z["x"], F.lit(" "), z["nxt"])))))


def ngram_terms(text: Column | str) -> Column:
    """The n-gram analyzer as one expression: word parts, then unigrams and
    bigrams (the parts are computed twice per row, never per element)."""
    return unigrams_and_bigrams(word_parts(text))


def with_ngram_terms(df: DataFrame, text: Column | str, out: str = "terms") -> DataFrame:
    """Add the n-gram analyzer's terms: word parts, then unigrams and bigrams.

    The parts are materialized as a column first, so the per-element lambda
    reads them instead of re-running the regular expressions.
    """
    tmp = f"_{out}_parts"
    return (df.withColumn(tmp, word_parts(text))
              .withColumn(out, unigrams_and_bigrams(tmp))
              .drop(tmp))


def _code_points(s: Column) -> Column:
    """The characters of a string, one per code point ('' gives [])."""
    return F.filter(F.split(s, ""), lambda c: c != "")


def java_string_hash(term: Column | str) -> Column:
    """``String.hashCode`` of the term as a signed 32-bit value (bigint).

    The hash folds h = 31*h + u over the UTF-16 code units u. ``split`` with
    an empty pattern yields code points and ``ascii`` their values, so code
    points above U+FFFF are expanded here into their surrogate pair. The
    state stays in [0, 2^32) so no step can overflow a long.
    """
    def step(h: Column, u: Column) -> Column:
        bmp = F.pmod(h * 31 + u, F.lit(MASK32))
        high = F.lit(0xD800) + F.shiftright(u - 0x10000, 10)
        low = F.lit(0xDC00) + (u - 0x10000).bitwiseAND(F.lit(0x3FF))
        pair = F.pmod(F.pmod(h * 31 + high, F.lit(MASK32)) * 31 + low, F.lit(MASK32))
        return F.when(u < 0x10000, bmp).otherwise(pair)

    units = F.transform(_code_points(_col(term)), lambda c: F.ascii(c).cast("long"))
    return F.aggregate(units, F.lit(0).cast("long"), step,
                       lambda h: F.when(h >= 2147483648, h - MASK32).otherwise(h))


def java_hash_bucket(term: Column | str, num_buckets: int) -> Column:
    """Bucket of a term: its Java string hash modulo V, made non-negative."""
    return F.pmod(java_string_hash(term), F.lit(num_buckets)).cast("int")


def ngram_buckets(parts: Column | str, num_buckets: int, words_at_once: int = WORDS_AT_ONCE) -> Column:
    """Buckets of the terms p1, 'p1 p2', p2, ..., pn of an array of word parts.

    Works on Arrow batches: each distinct part of a batch is hashed once, and
    hash(a + ' ' + b) = hash(a) * 31^(len b + 1) + 32 * 31^(len b) + hash(b)
    gives the bigrams without building them. The result lines up element by
    element with :func:`unigrams_and_bigrams`.
    """
    # The function is defined here so that it reaches the workers by value.
    def buckets(parts):
        import numpy as np
        import pyarrow as pa

        sizes = np.diff(parts.offsets.to_numpy())
        sizes = np.where(parts.is_null().to_numpy(zero_copy_only=False), 0, sizes)
        coded = parts.flatten().dictionary_encode()
        codes = np.append(coded.indices.to_numpy(), 0)  # the last word has a successor too
        words = [word.encode("utf-16-le") for word in coded.dictionary.to_pylist()]
        lengths = np.array([len(word) // 2 for word in words], np.int64)
        powers = np.cumprod(np.r_[1, np.full(lengths.max(initial=0) + 1, 31)].astype(np.uint32), dtype=np.uint32)
        ends = np.cumsum(lengths)
        units = np.frombuffer(b"".join(words), np.uint16).astype(np.uint32)
        units *= powers[np.repeat(ends, lengths) - np.arange(len(units)) - 1]
        sums = np.r_[0, np.cumsum(units, dtype=np.uint32)].astype(np.uint32)
        word_hashes, word_shifts = sums[ends] - sums[ends - lengths], powers[lengths]

        followed = np.ones(len(codes) - 1, bool)
        followed[np.cumsum(sizes)[sizes > 0] - 1] = False  # no bigram crosses documents
        values = [np.empty(0, np.int32)]
        for at in range(0, len(followed), words_at_once):
            some = codes[at:at + words_at_once + 1]
            hashes, shift = word_hashes[some], word_shifts[some[1:]]
            bigrams = shift * np.uint32(31) * hashes[:-1] + shift * np.uint32(32) + hashes[1:]
            terms = np.column_stack([hashes[:-1], bigrams])
            kept = np.column_stack([np.ones(len(terms), bool), followed[at:at + words_at_once]])
            values.append(np.mod(terms[kept].view(np.int32), num_buckets).astype(np.int32))
        offsets = np.r_[0, np.cumsum(np.maximum(2 * sizes - 1, 0))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)), mask=parts.is_null())

    return F.arrow_udf(buckets, "array<int>")(_col(parts))


def with_ngram_buckets(df: DataFrame, text: Column | str, num_buckets: int,
                       out: str = "buckets") -> DataFrame:
    """Add the hash buckets of the n-gram terms of ``text`` without building
    the bigram strings."""
    parts = f"_{out}_parts"
    return (df.withColumn(parts, word_parts(text))
              .withColumn(out, ngram_buckets(parts, num_buckets))
              .drop(parts))


def term_buckets(terms: Column | str, num_buckets: int) -> Column:
    """Bucket of every term of an array, in order (repeats kept)."""
    return F.transform(_col(terms), lambda t: java_hash_bucket(t, num_buckets))


def strip_line_breaks(text: Column | str, replacement: str = " ") -> Column:
    """Replace every maximal run of CR and LF characters by ``replacement``."""
    return F.regexp_replace(_col(text), r"[\r\n]+", replacement)
