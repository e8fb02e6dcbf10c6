"""Bad-record policies: skip and count, report, or fail the load.

``parsed`` frames carry ``error`` (NULL for a good record), as made by
``classify_records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skip_bad_records(parsed: DataFrame) -> DataFrame:
    """The default policy: drop bad records whole and keep the good ones."""
    return parsed.filter(F.col("error").isNull())


def bad_records(parsed: DataFrame) -> DataFrame:
    """Only the records with an error, for the reject report."""
    return parsed.filter(F.col("error").isNotNull())


def failure_message(where: Column | None = None) -> Column:
    """Text of the error raised in strict mode: the reason and where it happened."""
    parts = [F.lit("Bad record: "), F.col("error")]
    if where is not None:
        parts += [F.lit(" at "), where]
    return F.concat(*parts)


def fail_on_bad_records(parsed: DataFrame, where: Column | None = None) -> DataFrame:
    """Strict mode: the job fails on the first bad record it meets.

    The check sits in the filter predicate, so Catalyst cannot prune it
    away: a bad record raises while the data is read, and since Spark commits
    a write only when every task has succeeded, nothing from the failed job
    is left behind.  Good records pass through unchanged.
    """
    ok = F.when(F.col("error").isNull(), F.lit(True)).otherwise(F.raise_error(failure_message(where)).cast("boolean"))
    return parsed.filter(ok)


def count_bad_records(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of bad records, job-wide or per group ``by`` (partial sums per task)."""
    agg = F.count(F.col("error")).alias("bad_records")
    return parsed.groupBy(*by).agg(agg) if by else parsed.agg(agg)
