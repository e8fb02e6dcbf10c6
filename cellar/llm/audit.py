"""How text filters interact: what each removes in every order they could run in.

A document's fate depends only on which filters it fails, so documents are
counted once by that set.  The filters that have already run are a state; each
filter leads from one state to the next, and an order is a path from none to
all.  What a filter removes between two states is the same on every path, so it
is worked out once for each of these edges.  The paths that reach an edge times
those that go on from it are the orders in which the edge lies; with these
weights a filter's removals add up to its Shapley value.  The steps of every
single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import saved

#: Orders grow as the factorial of the filters; seven have 5,040.
MOST_FILTERS = 7


def text_checks(words: Column, text: Column) -> dict[str, Column]:
    """The filters that look at one text, each true where the text fails.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2 %
    of the characters are A to Z.  D: holds one of ``#$%&*|``.
    """
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(
    docs: DataFrame, checks: Callable[[Column, Column], dict[str, Column]] = text_checks,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
) -> DataFrame:
    """One row per document: doc_id, part, failed.

    ``failed`` has a bit for each of the ``checks``, the first one lowest, and
    one more for copies: texts identical to that of a smaller id anywhere in
    the table.  Words are runs of anything but ASCII white space.  Null texts
    and parts count as empty; a row without an id is no copy.

    Only ids and digests are shuffled, never texts.  The smallest id of each
    text is found by partial aggregation and joined back by id, so the copies
    of a text never meet in one task.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    fails = list(checks(F.col("words"), F.col("text")).values())
    bits = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))
    rows = saved(texts.select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(fails)).otherwise(0)).alias("failed")
    )


def count_failures(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents by part and by the filters they fail: part, failed, documents, good, toxic.

    ``good`` and ``toxic`` count documents that some row of ``labels`` gives
    quality 1 or toxic 1; labels and documents without an id do not match.
    """
    marks = [F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    marked = labels.select(F.col(id_col).alias("doc_id"), "quality", "toxic").groupBy("doc_id").agg(*marks)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    return failed.join(marked, "doc_id", "left").groupBy("part", "failed").agg(F.count("*").alias("documents"), *counts)


def edges(filters: int) -> list[tuple[int, int, int]]:
    """(filters that ran before, the filter that runs, orders in which it does so just then), as bits."""
    every = (1 << filters) - 1
    ways_to, ways_on = [1] + [0] * every, [0] * every + [1]
    bits = [1 << k for k in range(filters)]
    for state in range(1, every + 1):
        ways_to[state] = sum(ways_to[state ^ bit] for bit in bits if state & bit)
    for state in reversed(range(every)):
        ways_on[state] = sum(ways_on[state | bit] for bit in bits if not state & bit)
    return [(state, bit, ways_to[state] * ways_on[state | bit]) for state in range(every) for bit in bits if not state & bit]


def filter_steps(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What every step of every order of the filters does, for each part.

    ``counts`` comes from ``count_failures``; ``names`` has a letter for each
    filter, lowest bit first.  Columns: part, filter_order, step (from 1), and
    as numbers of documents kept (after this step), removed (here), redundant
    (fail this filter, but an earlier one removed them), unique_fails (fail no
    other filter), good_lost and toxic_lost (removed here), shapley (removed by
    this step's filter, summed over all orders).  A part has a row for every
    order and step, also where nothing is removed; without documents there are
    no parts and no rows.
    """
    if len(names) > MOST_FILTERS:
        raise ValueError(f"more than {MOST_FILTERS} filters have too many orders")
    spark = counts.sparkSession
    edge = F.explode(F.array(*[F.struct(*map(F.lit, e)) for e in edges(len(names))]))
    failed, before, now = F.col("failed"), F.col("edge.col1"), F.col("edge.col2")
    fails, gone = failed.bitwiseAND(now) != 0, failed.bitwiseAND(before) != 0

    def total(condition: Column, of: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    by_edge = counts.withColumn("edge", edge).groupBy("part", before.alias("before"), now.alias("now"), F.col("edge.col3").alias("orders")).agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(failed == now).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "now")).alias("shapley")
    steps = [
        ("".join(names[k] for k in order), step, sum(1 << k for k in order[: step - 1]), 1 << order[step - 1])
        for order in permutations(range(len(names))) for step in range(1, len(names) + 1)
    ]
    # At most 35,280 short rows, whatever the data.
    orders = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, before int, now int"))
    return by_edge.select("*", shapley).join(orders, ["before", "now"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
