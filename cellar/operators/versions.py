"""Reading versioned cells: current values, wide rows, lookups and counts.

A stored table keeps every written version of a cell.  Reads resolve them:
per cell the version with the greatest ``ts`` wins, then the latest write.
The write order is given as a list of columns, compared left to right.

Resolution is ``max`` over a struct of the ordering columns.  It is an
ordinary aggregate, so Spark merges versions inside each task before the
shuffle: a hot cell with millions of versions sends one row per task, not
millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.joins import BROADCAST_BYTES, fits_broadcast
from cellar.functions.workspace import checkpoint_root

CELL_KEY = ("table_name", "row_key", "family", "qualifier")

#: Slots that requested keys are hashed to; the taken ones are broadcast, so this bounds their size.
KEY_SLOTS = 1 << 22


def current_cells(
    cells: DataFrame,
    keys: Sequence[str] = CELL_KEY,
    order: Sequence[str | Column] = ("ts", "load_id", "value"),
    gathered: bool = False,
) -> DataFrame:
    """One row per cell ``keys``: the winning version's ``ts`` and ``value``.

    ``order`` lists the columns that rank versions, most significant first;
    it must start with ``ts``.  ``value`` is appended as the last tie-break
    when absent, so exact repeated rows collapse to one.

    ``gathered`` says that a join by key may have left all versions of a hot
    cell in one task.  Spark can't split what one task sends to another, so
    the versions of each cell are then dealt out before they are merged.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [c if isinstance(c, str) else f"_o{i}" for i, c in enumerate(order)]
    if "value" not in names:
        order_cols.append(F.col("value"))
        names.append("value")
    ranked = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)])
    # A scan task can read many times its memory in cells.  This brings the versions of a cell
    # together in partitions of bounded size; those of a hot cell are split again.
    spread = cells.withColumn("_spread", F.hash(*keys, *(order_cols if gathered else ()))).hint("rebalance", "_spread")
    best = group_cells(spread, keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, F.col("_best.ts").alias("ts"), F.col("_best.value").alias("value"))


def current_of_single(cells: DataFrame, keys: Sequence[str] = CELL_KEY, order: Sequence[str] = ("ts", "load_id", "value")) -> DataFrame:
    """Like ``current_cells``, for tables where most cells have one version.

    A first pass over the hashes of the keys finds the cells that may have
    several; only those are shuffled.  Where they are too many to broadcast
    their hashes, all cells are.
    """
    cell = F.xxhash64(*keys)
    several = cells.groupBy(cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_cell")
    checkpoint_root(cells.sparkSession)
    several = several.checkpoint()
    if several.count() * 8 > BROADCAST_BYTES:
        return current_cells(cells, keys, order)
    named, several = cells.withColumn("_cell", cell), F.broadcast(several)
    single = named.join(several, "_cell", "left_anti").select(*keys, "ts", "value")
    return single.unionByName(current_cells(named.join(several, "_cell", "left_semi"), keys, order))


def newest_versions(
    cells: DataFrame, count: int, keys: Sequence[str] = CELL_KEY, order: Sequence[str] = ("load_id", "value")
) -> DataFrame:
    """The ``count`` newest versions of every cell, one row for each ``ts``, with the columns of ``order``.

    Of rows that share a ``ts``, the greatest by ``order`` stays.
    Each task keeps only its own newest versions of a cell before the shuffle
    by cell, so a cell with millions of versions stays small.
    """
    best = F.max(F.struct(*order)).alias("_best")
    single = group_cells(cells, (*keys, "ts")).agg(best).select(*keys, "ts", "_best.*")
    newest = Window.partitionBy(*keys).orderBy(F.desc("ts"))
    return single.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= count).drop("_n")


def group_cells(cells: DataFrame, keys: Sequence[str]):
    """``groupBy`` on the cell keys, led by a 64-bit hash of them.

    Aggregates over string buffers are sort-based, and a sort compares an
    8-byte prefix of its first key first.  Leading with the hash gives every
    group a distinct prefix, so few comparisons reach the strings (table
    names, for example, are equal across a whole table).  The groups are the
    same, since the hash is a function of the keys.
    """
    return cells.groupBy(F.xxhash64(*keys).alias("_cell_hash"), *keys)


def undone_cells(cells: DataFrame, load_id: int, keys: Sequence[str] = CELL_KEY, order: Sequence[str] = ("ts", "load_id", "value")) -> DataFrame:
    """The cells whose current version changes when a load is taken out of ``cells``.

    Columns: ``keys``; ``ts`` and ``value`` before; ``restored_ts`` and
    ``restored_value`` after, NULL where no version is left.  Both versions
    come from one aggregation.
    """
    version = F.struct(*order)
    both = group_cells(cells, keys).agg(
        F.max(version).alias("_now"), F.max(F.when(F.col("load_id") != load_id, version)).alias("_then")
    )
    same = F.col("_now.ts").eqNullSafe(F.col("_then.ts")) & F.col("_now.value").eqNullSafe(F.col("_then.value"))
    return both.filter(~same).select(
        *keys, "_now.ts", "_now.value", F.col("_then.ts").alias("restored_ts"), F.col("_then.value").alias("restored_value")
    )


def column_name(family: Column, qualifier: Column) -> Column:
    """Wide-column name ``family:qualifier`` (``b:`` for an empty qualifier)."""
    return F.concat(family, F.lit(":"), qualifier)


def wide_rows(current: DataFrame, keys: Sequence[str] = ("table_name", "row_key")) -> DataFrame:
    """One row per row key with a ``cells`` map from ``family:qualifier`` to value."""
    entry = F.struct(column_name(F.col("family"), F.col("qualifier")).alias("k"), F.col("value").alias("v"))
    return current.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def pivot_family(current: DataFrame, family: str, qualifiers: Sequence[str], key: str = "row_key") -> DataFrame:
    """Wide rows of one family with a fixed list of qualifiers as columns.

    The qualifier list is given, so Spark needs no extra pass to find it.
    Every row key of ``current`` gets a row; NULL means it has no such cell.
    """
    in_family = F.col("family") == family
    cols = [F.max(F.when(in_family & (F.col("qualifier") == q), F.col("value"))).alias(q) for q in qualifiers]
    return current.groupBy(key).agg(*cols)


def restrict_to_keys(cells: DataFrame, keys: DataFrame, on: Sequence[str] = ("table_name", "row_key")) -> DataFrame:
    """Cells whose ``on`` columns appear in ``keys``, before any version is resolved.

    The requested keys are deduplicated and broadcast only when the requests'
    keys, which bound the distinct ones and are measured without a shuffle,
    take few bytes.  Otherwise cells whose key hashes to a slot that no request
    takes are dropped first, then both sides are shuffled and the keys are kept
    in memory, once each, so the cells need no sort.  Nothing stands between
    that shuffle and the join, so Spark can split the cells of a hot key.
    """
    requested = keys.select(*on)
    if fits_broadcast(requested):
        return cells.join(F.broadcast(requested.distinct()), list(on), "left_semi")
    slot = F.pmod(F.xxhash64(*on), F.lit(KEY_SLOTS)).alias("_slot")
    taken = F.broadcast(requested.select(slot).distinct())
    likely = cells.select("*", slot).join(taken, "_slot", "left_semi").drop("_slot")
    return likely.join(requested.hint("shuffle_hash"), list(on), "left_semi")


def lookup_cells(current: DataFrame, lookups: DataFrame) -> DataFrame:
    """Answer each lookup with the matching current cells.

    A lookup matches its table and exact row key, then its family when that
    is given, then its qualifier when both are given.  One row per lookup and
    cell: ``lookup_id``, ``family``, ``qualifier``, ``ts``, ``value``.
    """
    lk = lookups.select(
        "lookup_id",
        F.col("table_name").alias("_t"),
        F.col("row_key").alias("_k"),
        F.col("family").alias("_f"),
        F.col("qualifier").alias("_q"),
    )
    cond = (
        (F.col("table_name") == F.col("_t"))
        & (F.col("row_key") == F.col("_k"))
        & (F.col("_f").isNull() | (F.col("family") == F.col("_f")))
        & (F.col("_f").isNull() | F.col("_q").isNull() | (F.col("qualifier") == F.col("_q")))
    )
    return lk.join(current, cond, "inner").select("lookup_id", "family", "qualifier", "ts", "value")


def lookup_values(current: DataFrame, lookups: DataFrame) -> DataFrame:
    """Single-cell lookups: ``lookup_id`` and the cell's current value, or NULL."""
    lk = lookups.filter(F.col("family").isNotNull() & F.col("qualifier").isNotNull()).select(
        "lookup_id", *CELL_KEY
    )
    return lk.join(current.select(*CELL_KEY, "value"), list(CELL_KEY), "left").select("lookup_id", "value")


def count_rows(cells: DataFrame, by: Sequence[str] = ("table_name",)) -> DataFrame:
    """Distinct row keys per table: rows, not cells or versions."""
    return cells.groupBy(*by).agg(F.count_distinct("row_key").alias("row_count"))


def approx_count_rows(cells: DataFrame, by: Sequence[str] = ("table_name",), lg_k: int = 16) -> DataFrame:
    """Estimated distinct row keys per table from an HLL sketch with ``2**lg_k`` buckets.

    Each task builds one small sketch per table and the sketches are merged,
    so no distinct key is shuffled.  The relative standard error is about
    ``1.04 / sqrt(2**lg_k)``: 0.4% at the default, which keeps estimates
    within 2% with a wide margin; small tables are counted almost exactly.
    """
    # A sketch passes over empty strings, so every key gets a first character.
    sketch = F.hll_sketch_agg(F.concat(F.lit("k"), "row_key"), lg_k)
    return cells.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_rows"))


def ranked_keys(per_key: DataFrame, key: str) -> DataFrame:
    """``key``, ``below``, ``upto`` and ``total``: counts ``n`` of all keys before, up to and including each key.

    The per-key counts are range-partitioned and checkpointed so partition
    boundaries stay fixed, and cumulative counts come from per-partition totals
    plus a running sum inside each partition.  No step puts all keys in one task.
    """
    checkpoint_root(per_key.sparkSession)
    ordered = per_key.repartitionByRange(key).sortWithinPartitions(key)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = ordered.groupBy("_part").agg(F.sum("n").alias("_part_n"))
    # One row per partition, so this window is small by construction.
    base = totals.select(
        "_part",
        (F.sum("_part_n").over(Window.orderBy("_part")) - F.col("_part_n")).alias("_base"),
        F.sum("_part_n").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``base`` has one row per range partition, a count fixed by the plan.
    upto = ordered.withColumn("_upto_local", F.sum("n").over(within)).join(F.broadcast(base), "_part")
    return upto.select(
        key,
        (F.col("_base") + F.col("_upto_local") - F.col("n")).alias("below"),
        (F.col("_base") + F.col("_upto_local")).alias("upto"),
        "total",
    )


def key_split_points(cells: DataFrame, ranges: int = 16, key: str = "row_key") -> DataFrame:
    """Row keys that cut ``cells`` into ``ranges`` ranges of about equal cell counts.

    Returns ``split_no`` 1..ranges-1 and ``split_key``: the key at cumulative
    rank ``split_no * N / ranges`` in key order.  Cells are first counted per
    key, so a hot key collapses to one row per task.  A key holding many cells
    may serve as several equal splits.
    """
    ranked = ranked_keys(cells.groupBy(key).agg(F.count(F.lit(1)).alias("n")), key)
    # ``ranges - 1`` target ranks: a bounded side for the range-condition join.
    targets = F.broadcast(cells.sparkSession.range(1, ranges).select(F.col("id").cast("int").alias("split_no")))
    rank = F.col("split_no").cast("double") * F.col("total") / F.lit(float(ranges))
    hit = ranked.join(targets, (F.col("below") < rank) & (rank <= F.col("upto")), "inner")
    return hit.select("split_no", F.col(key).alias("split_key"))


def key_range_starts(cells: DataFrame, ranges: int, key: str = "row_key") -> list[str]:
    """The first keys of ``ranges`` ranges that hold equally many distinct keys, in order; none without cells."""
    ranked = ranked_keys(cells.select(key).distinct().withColumn("n", F.lit(1)), key)
    targets = F.broadcast(cells.sparkSession.range(ranges).withColumnRenamed("id", "range_no"))
    first = F.col("below") == F.floor(F.col("range_no") * F.col("total") / F.lit(ranges))
    # One key for each range of a table: metadata, like the names of its families.
    return [r[key] for r in ranked.join(targets, first).orderBy("range_no").select(key).collect()]
