"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never call into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of classes of each dataset; class codes are 0..K-1.
DATASET_CLASSES = {"mitbih": 5, "ptbdb": 2}

# Samples per beat: 1.496 s at 125 Hz.
SIGNAL_LENGTH = 187

_TWO_POW_53 = float(2**53)


def source_table_of(file_col: Column) -> Column:
    """Text before the first '.', or the whole name when it has none."""
    return F.substring_index(file_col, ".", 1)


def dataset_of(table_col: Column) -> Column:
    """Text before the first '_' of a source table, or all of it when it has none."""
    return F.substring_index(table_col, "_", 1)


def num_classes_of(dataset_col: Column) -> Column:
    """K for a dataset name, null for an unknown dataset."""
    expr = None
    for name, k in DATASET_CLASSES.items():
        expr = F.when(dataset_col == name, F.lit(k)) if expr is None else expr.when(dataset_col == name, F.lit(k))
    return expr


def uniform(seed, salt: str, *key_cols: Column) -> Column:
    """A reproducible draw in [0, 1) per row, a function of the seed, an operator salt and the row's key.

    It depends only on the row itself, so it is the same under any partitioning and on every rerun.
    The 53 high bits of a 64-bit xxhash become the mantissa of a double.
    """
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def argmax(arr: Column) -> Column:
    """0-based index of the largest element, lowest index on ties; null for a null or empty array or
    one holding a null or NaN."""
    bad = arr.isNull() | (F.size(arr) == 0) | F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    return F.when(~bad, (F.array_position(arr, F.array_max(arr)) - 1).cast("int"))


def log_softmax(arr: Column) -> Column:
    """z - max - ln(sum exp(z - max)), stable for large magnitudes; null for null, empty or NaN input."""
    bad = arr.isNull() | (F.size(arr) == 0) | F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    m = F.array_max(arr)
    lse = F.log(F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, z: acc + F.exp(z - m)))
    return F.when(~bad, F.transform(arr, lambda z: z - m - lse))


def usable_logits(logits: Column, dataset_col: Column) -> Column:
    """True when logits are non-null, free of null and NaN, and hold K values for the dataset."""
    return (
        logits.isNotNull()
        & (F.size(logits) == num_classes_of(dataset_col))
        & ~F.exists(logits, lambda x: x.isNull() | F.isnan(x))
    )


def clean_zero(c: Column) -> Column:
    """Adds 0.0 so that a negative zero prints and hashes as zero."""
    return c + F.lit(0.0)
