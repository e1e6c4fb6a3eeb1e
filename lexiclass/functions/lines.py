"""Parsing of ``label|||text`` lines and the reproducible hash split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|||"

# A usable label, after trimming spaces, tabs, CR and LF: a plain decimal
# number with an optional exponent. NaN and Infinity are excluded here, and
# values that overflow a double (1e400) are rejected after the cast.
LABEL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

LABEL_TRIM_CHARS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_field(value: Column | str) -> Column:
    """Everything before the first separator, or the whole line without one."""
    return F.substring_index(_col(value), SEPARATOR, 1)


def text_field(value: Column | str, truncate: bool = False) -> Column:
    """Everything after the first separator (later separators stay), or ''.

    ``truncate`` keeps only the part up to a second separator, as a parser
    that splits the whole line at every separator would.
    """
    v = _col(value)
    pos = F.instr(v, SEPARATOR)
    rest = F.when(pos > 0, v.substr(pos + 3, F.length(v) + 1)).otherwise(F.lit(""))
    return F.substring_index(rest, SEPARATOR, 1) if truncate else rest


def parsed_label(value: Column | str) -> Column:
    """The label as a double, or null when it is not usable.

    ``04``, `` 4`` and ``4.0`` give 4.0; ``-0`` gives 0.0; ``NaN``,
    ``Infinity``, ``1e400`` and the empty string give null.
    """
    raw = F.trim(label_field(value), F.lit(LABEL_TRIM_CHARS))
    number = F.when(raw.rlike(LABEL_PATTERN), raw.try_cast("double"))
    finite = number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
    return F.when(finite, F.when(number == 0, F.lit(0.0)).otherwise(number))


def unusable_reason(value: Column | str) -> Column:
    """Why a line has no usable label, or null when it has one."""
    raw = F.trim(label_field(value), F.lit(LABEL_TRIM_CHARS))
    return (F.when(raw == "", F.lit("empty label"))
            .when(~raw.rlike(LABEL_PATTERN), F.lit("label is not a number"))
            .when(parsed_label(value).isNull(), F.lit("label is not finite")))


def hash_percent(key: Column | str, prefix: str) -> Column:
    """A number in 0..99 from the first 8 hex digits of MD5(prefix + key).

    Depends only on the key, so splits agree across reruns and partitionings.
    """
    digest = F.md5(F.concat(F.lit(prefix), _col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def hash_bucket(key: Column | str, prefix: str, modulus: int) -> Column:
    """The first 8 hex digits of MD5(prefix + key), modulo ``modulus``."""
    digest = F.md5(F.concat(F.lit(prefix), _col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"),
                  F.lit(modulus)).cast("int")


def split_name(key: Column | str, seed: int = 42, train_percent: int = 70) -> Column:
    """'train' for about ``train_percent``% of keys, else 'test'."""
    return F.when(hash_percent(key, f"{seed}:") < train_percent,
                  F.lit("train")).otherwise(F.lit("test"))


def fold_number(key: Column | str, seed: int = 42, folds: int = 3) -> Column:
    """Cross-validation fold 0..folds-1, independent of the train/test split."""
    return hash_bucket(key, f"fold:{seed}:", folds)
