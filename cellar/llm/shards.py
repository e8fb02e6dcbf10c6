"""Shards of equal size that keep linked documents together.

A group larger than a shard fills whole shards first.  All other documents
start in an even split.  Balanced label propagation then moves linked documents to the shard where most of their neighbours are, until no move
that the quotas admit lowers the number of cut links.  Groups that are still
split are taken out and packed into the room that is left, the largest first,
so that only those are parted for which no shard has room.  At the end all
documents are put in the order of their shards and cut into parts whose sizes
differ by one at most; what the cuts shift are documents without links, as far
as there are any, then small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.common import id_and_text, saved

#: Groups over this share of a shard are joined by broadcast, and packed one by one if they are left split; there are
#: at most as many for each shard as its inverse.
LARGE = 0.001


def chance(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / float(1 << 20)


def dealt(groups: list[tuple[bytes, int, int]], free: list[int]) -> list[tuple[bytes, int, int, float, float]]:
    """(digest, hub, shard, low, high) for each part of the groups (digest, size, hub), with its bounds from 0 to 1.

    The room taken is subtracted from ``free``.
    """
    out = []
    for digest, size, hub in sorted(groups, key=lambda g: (-g[1], g[0])):
        done = 0
        while done < size:
            shard = max(range(len(free)), key=free.__getitem__)
            part = min(size - done, free[shard])
            out.append((digest, hub, shard, done / size, (done + part) / size))
            free[shard] -= part
            done += part
    return out


def admitted(asked: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The share of the moves to each shard that fits, given (from, to) counts; leavers make room in the same round."""
    shares = [1.0] * len(room)
    while True:
        fits = []
        for shard, free in enumerate(room):
            come = sum(n for (_, to), n in asked.items() if to == shard)
            leave = sum(n * shares[to] for (start, to), n in asked.items() if start == shard)
            fits.append(max(0.0, min(shares[shard], (free + leave) / come)) if come else 1.0)
        if max(a - b for a, b in zip(shares, fits)) < 1e-6:
            return fits
        shares = fits


def join_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``digest``.  The rows of ``large`` groups stay where they lie, as any number of them may share one."""
    large, small = F.broadcast(groups.filter("large").drop("large")), groups.filter("not large").drop("large")
    return rows.filter("large").join(large, "digest", how).unionByName(rows.filter("not large").join(small, "digest", how))


def counts_by(rows: DataFrame, *columns: str) -> dict[tuple, int]:
    """Rows for each value of a few columns that name shards."""
    return {tuple(r)[:-1]: r["n"] for r in rows.groupBy(*columns).agg(F.count("*").alias("n")).collect()}


def propagate_labels(places: DataFrame, room: list[int]) -> DataFrame:
    """The rows with their last shard in ``near``; all of a digest are linked to its ``hub``, the smallest id.

    Hubs and the others take turns, so that no two neighbours move at once and
    every move lowers the number of cut links.  ``room`` is kept up to date.
    """
    turn = idle = 0
    hub = F.col("doc_id") == F.col("hub")
    while idle < 2:
        homes = places.filter(hub).groupBy("digest", "large").agg(F.min("near").alias("home"))
        if turn % 2:
            votes = join_groups(places.filter(~hub).groupBy("digest", "large", "near").agg(F.count("*").alias("votes")), homes)
            wishes = votes.groupBy("digest", "large").agg(
                F.max_by("near", F.struct("votes", F.col("near") == F.col("home"), -F.col("near"))).alias("wish")
            )
        else:
            wishes = homes.withColumnRenamed("home", "wish")
        able = (hub if turn % 2 else ~hub) & (F.col("wish") != F.col("near"))
        moves = saved(join_groups(places, wishes).withColumn("moving", able))
        asked = counts_by(moves.filter("moving"), "near", "wish")
        shares = admitted(asked, room)
        turn, idle = turn + 1, idle + 1
        if sum(n * shares[to] for (_, to), n in asked.items()) < 1:
            continue
        share = F.element_at(F.array(*map(F.lit, shares)), F.col("wish") + 1)
        goes = F.col("moving") & (chance(F.lit(turn), "doc_id") < share)
        for (start, to), n in counts_by(moves.filter(goes), "near", "wish").items():
            room[start] += n
            room[to] -= n
            idle = 0
        places = moves.withColumn("near", F.when(goes, F.col("wish")).otherwise(F.col("near"))).drop("wish", "moving")
    return places


def dealt_rows(rows: DataFrame, groups: DataFrame, room: list[int]) -> DataFrame:
    """The rows of a bounded number of ``groups`` with new shards in ``near``: each group where most room is left.

    If a group has to be parted, its hub goes with the first part, the largest.
    """
    sizes = [(bytes(r["digest"]), r["n"], r["hub"]) for r in groups.select("digest", "n", "hub").collect()]
    parts = [(digest, shard, low, high) for digest, _, shard, low, high in dealt(sizes, room)]
    bounds = rows.sparkSession.createDataFrame(parts, "digest binary, near int, low double, high double")
    draw = F.when(F.col("doc_id") == F.col("hub"), 0.0).otherwise(chance("doc_id", F.lit("part")))
    return rows.drop("near").join(F.broadcast(bounds), "digest").filter((draw >= F.col("low")) & (draw < F.col("high"))).drop("low", "high")


def pack_split_groups(places: DataFrame, room: list[int]) -> DataFrame:
    """The rows with every group that lies in several shards packed anew; ``room`` is kept up to date."""
    split = saved(
        places.groupBy("digest", "large", "hub").agg(F.count("*").alias("n"), F.min("near").alias("a"), F.max("near").alias("b"))
        .filter("a < b").select("digest", "large", "hub", "n")
    )
    if split.isEmpty():
        return places
    marked = saved(join_groups(places, split.select("digest", "large", F.lit(True).alias("split")), "left"))
    for (shard,), n in counts_by(marked.filter("split"), "near").items():
        room[shard] += n
    again = marked.filter("split").drop("split")
    large = dealt_rows(again.filter("large"), split.filter("large"), room)
    small = again.filter("not large").withColumn("near", filling(room, chance("digest")).cast("int"))
    for (shard,), n in counts_by(small, "near").items():
        room[shard] -= n
    return marked.filter("split is null").drop("split").unionByName(large).unionByName(small)


def filling(free: list[int], draw: Column) -> Column:
    """A shard for each draw from 0 to 1, so that what is drawn evens out the room left."""
    free = [max(0, n) for n in free]
    ends = [sum(free[: s + 1]) / (sum(free) or 1) for s in range(len(free))]
    return F.coalesce(*(F.when(draw < end, s) for s, end in enumerate(ends)), F.lit(len(free) - 1))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``place``, their number from 0 in the given order.

    Every partition counts its own rows; only the partitions' totals are summed up in one place.
    """
    ordered = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    counted = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    totals = counted.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(totals.select("part", before.alias("before")))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return counted.join(starts, "part").withColumn("place", place).drop("at", "part", "before")


def balanced_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Documents with equal texts are linked.  Counts differ by one at most
    between shards (law ``rows``); ``slot`` numbers the rows of a shard from 0.
    ``size`` is the text's bytes plus 1.  A null text counts as empty.  Rows
    with a null id have no links; rows that share an id are placed one by one.
    ``grown_shard`` is null, as a further shard would take rows from all others.
    An empty table gives no rows.
    """
    text = F.col("text").cast("binary")
    rows = saved(id_and_text(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ))
    total = rows.count()
    least, larger = divmod(total, shards)
    quota = [least + (s < larger) for s in range(shards)]
    groups = saved(
        rows.filter("doc_id is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("most"), F.count("*").alias("n")).filter("hub < most")
        .select("digest", "hub", "n", (F.col("n") > LARGE * total / shards).alias("large"))
    )
    large = F.broadcast(groups.filter("large").select("digest", "large"))
    flagged = rows.join(large, "digest", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    hub = F.when(F.col("doc_id").isNotNull(), F.col("hub"))
    placed = saved(join_groups(flagged, groups, "left").withColumn("hub", hub))
    room, exceeds = list(quota), F.col("n") > max(quota)
    # Fewer groups than shards can be larger than one.
    parted = dealt_rows(placed.filter("hub is not null").filter(exceeds), groups.filter(exceeds), room)
    start = placed.filter("hub is not null").filter(~exceeds).withColumn("near", filling(room, chance("doc_id")).cast("int"))
    for (shard,), n in counts_by(start, "near").items():
        room[shard] -= n
    together = saved(pack_split_groups(propagate_labels(start, room), room).unionByName(parted))
    alone = placed.filter("hub is null").withColumn("near", F.lit(None).cast("int"))
    lone = total - together.count()
    # Large groups lie in the middle of their shard, then small ones; the cuts fall among the documents without links.
    side = F.when(F.col("near").isNull(), 4 * F.floor(2 * chance("digest", "doc_id"))).otherwise(1 + 2 * F.floor(2 * chance("digest", F.lit("side"))))
    columns = "doc_id", "size", "text_crc32", "near", F.when(F.col("near").isNotNull() & F.col("large"), 2).otherwise(side).cast("int").alias("zone")
    alone = numbered(alone.select(*columns, F.xxhash64("doc_id", "digest").alias("mixed")), ["mixed"])
    among = (F.col("place") + 0.5) / max(1, lone)
    ordered = together.select(*columns, "digest").unionByName(
        alone.withColumn("near", filling(room, among).cast("int")).drop("mixed", "place"), True
    )
    place, full = F.col("place"), F.lit(larger * (least + 1))
    shard = F.when(place < full, F.floor(place / (least + 1))).otherwise(larger + F.floor((place - full) / max(1, least)))
    first = F.col("shard") * least + F.least("shard", F.lit(larger))
    return (
        numbered(ordered, ["near", "zone", "digest", "doc_id", "text_crc32"])
        .withColumn("shard", shard.cast("int"))
        .select(
            "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (place - first).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def cut_links(docs: DataFrame, placed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row: links, cut, least.  How many links the shards in ``placed`` cut, and how many any even split must.

    Every document is linked to the first one with the same text.  ``docs``
    has unique ids.  A group larger than a shard loses at least what exceeds
    it; ``least`` adds that up.
    """
    quota = max(counts_by(placed, "shard").values(), default=0)
    text = id_and_text(docs, id_col, text_col).select("doc_id", F.sha2("text", 256).alias("digest"))
    spread = text.join(placed.select("doc_id", "shard"), "doc_id").groupBy("digest", "shard").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    groups = spread.groupBy("digest").agg(F.sum("n").alias("all"), F.min_by("n", "first").alias("with_first"))
    return groups.agg(
        F.sum(F.col("all") - 1).alias("links"), F.sum(F.col("all") - F.col("with_first")).alias("cut"),
        F.sum(F.greatest(F.col("all") - quota, F.lit(0))).alias("least"),
    )
