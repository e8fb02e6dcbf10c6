"""Duplicates, repeated passages, leaks and shards against brute force on small, odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cellar.llm import repeats
from cellar.llm.decontaminate import Items, benchmark_leaks, drop_leaks, edits_allowed
from cellar.llm.exact import drop_exact_duplicates, exact_duplicates, merge_summary
from cellar.llm.graph import components
from cellar.llm.repeats import repeated_bytes
from cellar.llm.shards import balanced_shards, cut_links, propagate_labels
from cellar.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicates

WORDS = "river stone cloud amber falcon copper window garden silver market north paper engine cotton".split()


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"digest": F.lit("x"), "component_id": F.lit(None).cast("int"), "name": F.lit(1), "shard": F.lit(9)})


ROWS = [
    (5, prose(1)), (3, prose(1)), (9, prose(1).replace(" ", " \t\n", 3)), (4, prose(2)), (7, None), (8, ""), (1, " \n "),
    (2, "é ß"), (6, "é ß"), (10, prose(3, 4000)), (11, prose(3, 4000) + " more"), (None, prose(2)), (12, "word"), (12, "word"),
]


def test_exact_duplicates(spark):
    normal = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for _, t in ROWS]
    expected = []
    for (doc_id, _), text in zip(ROWS, normal):
        ids = [d for (d, _), other in zip(ROWS, normal) if other == text]
        keep = min(d for d in ids if d is not None)
        expected.append((doc_id, keep, len(ids), doc_id is None or doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    for size in (1000, 1):
        found = exact_duplicates(documents(spark, ROWS), summary_size=size)
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    kept = drop_exact_duplicates(documents(spark, ROWS))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 7, 10, 11, 12, 12]
    assert kept.columns == documents(spark, ROWS).columns


def test_summaries_keep_every_heavy_item():
    draw = random.Random(2)
    items = [b"hot"] * 300 + [str(draw.random()).encode() for _ in range(500)]
    draw.shuffle(items)
    counters: dict[bytes, int] = {}
    for at in range(0, len(items), 50):
        counters = merge_summary(counters, {x: items[at : at + 50].count(x) for x in items[at : at + 50]}, 5)
    assert len(counters) <= 5 and 300 - 800 / 6 <= counters[b"hot"] <= 300


def test_pairs_of_close_fingerprints_are_complete(spark):
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for p in prints * 5]
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = close_pairs(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"), 4).collect()
    expected = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4}
    assert sorted(map(sorted, found)) == sorted(map(sorted, expected))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    found = {r.doc_id: r for r in near_duplicates(documents(spark, ROWS)).collect()}
    assert {found[d].component_id for d in (3, 5, 9)} == {3}
    assert {found[d].component_id for d in (1, 7, 8)} == {1} and found[7].fingerprint == "0" * 16
    assert found[11].component_id == 10 and found[4].component_id == 4 == found[None].component_id
    assert fingerprint("A b\tC d", 4) == fingerprint("a b c d", 4) != fingerprint("É b c d", 4)
    assert {r.doc_id for r in drop_near_duplicates(documents(spark, ROWS)).collect()} == {1, 2, 3, 4, 10, 12, None}


def brute_repeats(rows, length=50):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        own, gone = {data[i : i + length] for i in range(len(data) - length + 1)}, bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
        seen |= own
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_bytes(spark):
    draw, source = random.Random(6), prose(8, 400)
    rows = [(k, "".join(source[s : s + draw.randint(20, 130)] for s in draw.choices(range(2000), k=4))) for k in range(150)]
    rows += [(200, "a" * 300), (201, "a" * 49), (202, "b" + "a" * 51), (203, "ñ" * 60), (204, "xñ" + "ñ" * 40), (-1, "")]
    found = repeated_bytes(documents(spark, rows).repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_repeats(rows)
    odd = repeated_bytes(documents(spark, [(None, source), (1, source), (2, None)])).collect()
    assert {r.doc_id: r.n_removed for r in odd} == {None: 0, 1: 0, 2: 0}


@pytest.mark.parametrize("crowd", [1, 20])
def test_strings_of_common_passages_do_not_meet_in_one_task(spark, monkeypatch, crowd):
    passage = prose(9, 20)
    rows = [(k, f"{prose(100 + k, 5)} {passage}{prose(300 + k % 90, 12)}") for k in range(120)]
    monkeypatch.setattr(repeats, "CROWD", crowd)
    compared = []
    monkeypatch.setattr(repeats, "crowded_strings", lambda pieces, f=repeats.crowded_strings: compared.append(pieces.count()) or f(pieces))
    found = repeated_bytes(documents(spark, rows).repartition(40)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_repeats(rows) and compared[0] > 20


def test_spans_and_strings_are_dealt_out_in_few_rows_and_bytes():
    texts = [prose(500 + k, 300) for k in range(60)]
    rows = [{"doc_id": k, "starts": [7]} for k in range(60)]
    for dealt in (repeats.named_spans(list(range(60)), texts), repeats.string_digests(rows, [[t.encode()] for t in texts])):
        dealt = list(dealt)
        spans = sum(count for _, count, *_ in dealt)
        assert len(dealt) <= repeats.CROWD < spans
        assert sum(len(column) for _, _, *columns in dealt for column in columns) < 20 * spans


def test_leaks_with_and_without_changes(spark):
    item = prose(20, 40).split()
    changed = item[:5] + ["changed"] + item[6:20] + item[21:30] + ["added"] + item[30:]
    other = prose(21, 40).split()
    rows = [
        (1, f"{prose(30)} {' '.join(item).upper()} {prose(31)}"), (2, f"{prose(32)} {' '.join(changed)}"), (3, prose(33, 500)),
        (4, " ".join(item[:20] + other[:20])), (5, None), (6, ""),
    ]
    benchmark = spark.createDataFrame([(70, " ".join(item)), (71, "too short"), (72, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.first_word) for r in benchmark_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 70): (0, 60), (2, 70): (3, 60)}
    assert sorted(r.doc_id for r in drop_leaks(documents(spark, rows), benchmark).collect()) == [3, 4, 5, 6]
    assert benchmark_leaks(documents(spark, rows), benchmark.filter("item_id > 70")).count() == 0


@pytest.mark.parametrize("words", [5, 20, 50, 100, 300, 1000])
def test_passages_with_all_edits_allowed_are_found(words):
    draw, edits, found = random.Random(words), edits_allowed(words, 0.8), 0
    texts = [[f"w{draw.randrange(5000)}" for _ in range(words)] for _ in range(100)]
    items = Items([(k, " ".join(t)) for k, t in enumerate(texts)], 0.8, 0.99, 5)
    for k, text in enumerate(texts):
        passage = list(text)
        for _ in range(edits):
            at = draw.randrange(1, len(passage))
            match draw.choice(["replace", "insert", "delete"]):
                case "replace":
                    passage[at] = f"x{draw.randrange(5000)}"
                case "insert":
                    passage.insert(at, f"w{draw.randrange(5000)}")
                case "delete":
                    del passage[at]
        around = [f"w{draw.randrange(5000)}" for _ in range(400)]
        matches = {item: n for item, n, *_ in items.find(" ".join(around[:200] + passage + around[200:]))}
        assert all(n <= edits for n in matches.values())
        found += k in matches
    assert found >= 99


def test_matches_equal_the_edit_distance_at_every_place():
    draw = random.Random(12)
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randint(5, 12))] for _ in range(40)]
    items = Items([(k, " ".join(t)) for k, t in enumerate(texts)], 0.8, 1 - 1e-9, 5)
    for _ in range(60):
        text = [draw.choice("abcdefgh") for _ in range(60)]
        want = {}
        for k, item in enumerate(texts):
            row = [0] * (len(text) + 1)
            for i, word in enumerate(item, 1):
                last, row = row, [i]
                for j, other in enumerate(text, 1):
                    row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != other)))
            if min(row) <= edits_allowed(len(item), 0.8):
                want[k] = min(row)
        assert {item: n for item, n, *_ in items.find(" ".join(text))} == want


def test_leaks_in_odd_tables(spark):
    item = prose(40, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string").withColumn("doc_id", F.lit("x"))
    long = f"{prose(41, 200_000)} {item}"
    rows = documents(spark, [(1, long), (2, item), (2, item), (None, item), (3, prose(42, 30))])
    assert sorted((r.doc_id or 0, r.edits) for r in benchmark_leaks(rows, benchmark).collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert benchmark_leaks(rows.limit(0), benchmark).count() == drop_leaks(rows.limit(0), benchmark).count() == 0
    assert [r.doc_id for r in drop_leaks(rows, benchmark).collect()] == [3]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(k, prose(k // 3 if k < 90 else k)) for k in range(203)] + [(None, "x"), (300, None)]
    found = balanced_shards(documents(spark, rows)).toPandas()
    counts = found.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(found) == 205 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and found.groupby("shard").slot.nunique().sum() == 205
    place = dict(zip(found.doc_id, found.shard))
    assert sum(len({place[k], place[k + 1], place[k + 2]}) == 1 for k in range(0, 90, 3)) == 30


@pytest.mark.parametrize("sizes, least", [([12] * 34, 7 * 11), ([300] + [3] * 36, 250), ([10] * 10 + [1] * 300, 0)])
def test_few_links_are_cut(spark, sizes, least):
    # The first groups fill all shards, so each of the seven cuts can part one of them; 300 copies need six shards of 51.
    texts = [k for k, n in enumerate(sizes) for _ in range(n)]
    docs = documents(spark, [(k, prose(t)) for k, t in enumerate(texts)])
    shards = balanced_shards(docs).cache()
    found = shards.collect()
    place, first = {r.doc_id: r.shard for r in found}, {t: texts.index(t) for t in texts}
    cut = sum(place[k] != place[first[t]] for k, t in enumerate(texts))
    quota = -(-len(texts) // 8)
    assert cut <= least
    assert tuple(cut_links(docs, shards).first()) == (len(texts) - len(sizes), cut, sum(max(0, n - quota) for n in sizes))


def test_labels_spread_until_no_move_helps(spark):
    rows = [(k, k // 4 * 4, f"g{k // 4}", k % 3) for k in range(400)]
    places = spark.createDataFrame(rows, "doc_id long, hub long, name string, near int").select(
        "doc_id", "hub", F.encode("name", "utf-8").alias("digest"), (F.col("hub") < 40).alias("large"), "near"
    )
    room = [500, 500, 500]
    moved = propagate_labels(places, room).collect()
    assert len(moved) == 400 and len({(r.hub, r.near) for r in moved}) == 100
    assert sum(room) == 1500 and [500 - n for n in room] == [
        sum(r.near == s for r in moved) - sum(r[3] == s for r in rows) for s in range(3)
    ]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, repeated_bytes, balanced_shards])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
