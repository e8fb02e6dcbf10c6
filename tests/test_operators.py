"""Operator rules on small rows built here, including odd ones, and record scans of real files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellar.functions.spec import ColumnSpec, SpecError
from cellar.operators import versions
from cellar.operators.cells import to_cells, to_rows
from cellar.operators.fields import classify_records, map_columns, split_fields, with_row_key
from cellar.operators.validation import count_bad_records, fail_on_bad_records
from cellar.sources.records import read_records, split_records, with_offsets


def parse(spark, records, spec="HBASE_ROW_KEY,cf:a,cf:b", field_sep="$"):
    s = ColumnSpec.parse(spec)
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "record_no INT, value STRING")
    return with_row_key(classify_records(split_fields(df, field_sep), s.width, s.key_index), s.key_index), s


def cells_of(spark, records, **kw):
    parsed, spec = parse(spark, records, **kw)
    rows = to_cells(parsed.filter("error IS NULL"), spec).collect()
    return [(r["row_key"], r["family"], r["qualifier"], r["value"]) for r in rows]


def test_missing_trailing_field_gives_no_cell_and_empty_field_an_empty_cell(spark):
    assert cells_of(spark, ["k$1"]) == [("k", "cf", "a", "1")]
    assert cells_of(spark, ["k$"]) == [("k", "cf", "a", "")]


def test_bad_record_reasons(spark):
    parsed, _ = parse(spark, ["k", "", "k$1$2$", "$1"])
    errors = [r["error"] for r in parsed.orderBy("record_no").collect()]
    assert errors == ["No delimiter", "No delimiter", "Excessive columns", None]
    moved, _ = parse(spark, ["1$2", "1$2$k"], spec="cf:a,cf:b,HBASE_ROW_KEY")
    rows = moved.orderBy("record_no").collect()
    assert rows[0]["error"] == "No row key"
    assert (rows[1]["error"], rows[1]["row_key"]) == (None, "k")


def test_no_quoting_and_leftmost_separators(spark):
    assert cells_of(spark, ['k$"x$y"']) == [("k", "cf", "a", '"x'), ("k", "cf", "b", 'y"')]
    parsed, _ = parse(spark, ["k....v"], field_sep="...")
    assert parsed.first()["fields"] == ["k", ".v"]
    parsed, _ = parse(spark, ["k$$$$v"], field_sep="$$$")
    assert parsed.first()["fields"] == ["k", "$v"]


def test_spec_entries_bare_family_and_colon_qualifier(spark):
    spec = ColumnSpec.parse("HBASE_ROW_KEY, cf, cf:x:y")
    assert [(e.family, e.qualifier) for e in spec.values] == [("cf", ""), ("cf", "x:y")]
    assert cells_of(spark, ["k$1$2"], spec="HBASE_ROW_KEY, cf, cf:x:y") == [("k", "cf", "", "1"), ("k", "cf", "x:y", "2")]


def test_spec_checks():
    with pytest.raises(SpecError, match="exactly one"):
        ColumnSpec.parse("HBASE_ROW_KEY,cf:a,HBASE_ROW_KEY").check()
    with pytest.raises(SpecError, match="in addition"):
        ColumnSpec.parse("HBASE_ROW_KEY").check()
    with pytest.raises(SpecError, match="Duplicate"):
        ColumnSpec.parse("HBASE_ROW_KEY,cf:a,cf:a").check()
    with pytest.raises(SpecError, match="Empty family"):
        ColumnSpec.parse("HBASE_ROW_KEY,:a").check()
    with pytest.raises(SpecError, match="Undeclared"):
        ColumnSpec.parse("HBASE_ROW_KEY,zz:a").check({"cf"})


def test_label_strip_keeps_key(spark):
    parsed, spec = parse(spark, ["id=7$p=q=r$none"])
    rows = to_cells(parsed, spec, "=").collect()
    assert [(r["row_key"], r["value"]) for r in rows] == [("id=7", "q=r"), ("id=7", "")]


def test_strip_prefix_on_wide_rows(spark):
    from cellar.operators.cells import strip_prefix

    parsed, spec = parse(spark, ["id=7$p=q=r", "id=8$note=$x"], spec="HBASE_ROW_KEY,cf:a,cf:b")
    wide = strip_prefix(map_columns(parsed, spec), "=").orderBy("row_key").collect()
    assert [(r["row_key"], r["cf:a"], r["cf:b"]) for r in wide] == [("id=7", "q=r", None), ("id=8", "", "")]


def test_row_assembly_and_wide_form(spark):
    parsed, spec = parse(spark, ["k$1", "k$2$3"])
    rows = to_rows(parsed, spec, ts=7).orderBy("row_key", F.size("cells")).collect()
    assert [r["row_key"] for r in rows] == ["k", "k"]
    assert [[(c["qualifier"], c["value"]) for c in r["cells"]] for r in rows] == [[("a", "1")], [("a", "2"), ("b", "3")]]
    wide = map_columns(parsed, spec).orderBy("cf:a").collect()
    assert [(r["row_key"], r["cf:a"], r["cf:b"]) for r in wide] == [("k", "1", None), ("k", "2", "3")]


def test_strict_filter_raises_and_counter_counts(spark):
    parsed, _ = parse(spark, ["k$1", "bad"])
    assert count_bad_records(parsed).first()["bad_records"] == 1
    with pytest.raises(Exception, match="No delimiter"):
        fail_on_bad_records(parsed).count()
    # An unused check column would be pruned; the predicate form must still fire.
    with pytest.raises(Exception, match="No delimiter"):
        fail_on_bad_records(parsed).select("record_no").count()


def files_df(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "file_id BIGINT, body STRING")


def records_of(spark, body, sep, lines=False):
    df = split_records(files_df(spark, [body]), record_sep=None if lines else sep, lines=lines, keep=["file_id"])
    return [r["value"] for r in df.orderBy("record_no").collect()]


def test_record_separator_rules(spark):
    assert records_of(spark, "#a##b#", "#") == ["", "a", "", "b"]
    assert records_of(spark, "x####y", "###") == ["x", "#y"]
    assert records_of(spark, "", "#") == []
    assert records_of(spark, "a\r\nb\rc\n", "\n") == ["a\r", "b\rc"]
    assert records_of(spark, "x\r\r\ny", "\r\n") == ["x\r", "y"]
    assert records_of(spark, "a\r\nb\rc\n\nd", None, lines=True) == ["a", "b", "c", "", "d"]


def test_offsets_include_the_ending_separator(spark):
    df = split_records(files_df(spark, ["a$1###bb$2###c$3"]), record_sep="###", keep=["file_id"], with_ends=True)
    got = [(r["start_offset"], r["end_offset"]) for r in with_offsets(df).orderBy("record_no").collect()]
    assert got == [(0, 6), (6, 13), (13, 16)]
    lines = split_records(files_df(spark, ["é\r\nb\rc\n"]), record_sep=None, lines=True, keep=["file_id"], with_ends=True)
    got = [(r["start_offset"], r["end_offset"]) for r in with_offsets(lines).orderBy("record_no").collect()]
    assert got == [(0, 4), (4, 6), (6, 8)]


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize(
    "content,sep,expected",
    [
        ("a$1#b$2#c$3", "#", ["a$1", "b$2", "c$3"]),
        ("a$1###b$2###c$3", "###", ["a$1", "b$2", "c$3"]),
        ("aaaaaaa$1#b$2", "#", ["aaaaaaa$1", "b$2"]),
        ("k0$v####k1$v####k2$v####k3$v", "###", ["k0$v", "#k1$v", "#k2$v", "#k3$v"]),
    ],
)
def test_whole_file_reader_is_exact_for_any_split_size(spark, scratch, small_splits, content, sep, expected):
    path = Path(scratch) / "f.dat"
    path.write_bytes(content.encode())
    got = [r["value"] for r in read_records(spark, str(path), sep).orderBy("record_no").collect()]
    assert got == expected


def test_byte_exact_records(spark, scratch):
    path = Path(scratch) / "b.dat"
    path.write_bytes(b"k$v\xfe#k2$w")
    got = [bytes(r["value"]) for r in read_records(spark, str(path), "#", binary=True).orderBy("record_no").collect()]
    assert got == [b"k$v\xfe", b"k2$w"]


@settings(max_examples=25, deadline=None)
@given(
    pieces=st.lists(st.text(alphabet="ab#\n\r$é", max_size=6), max_size=6),
    sep=st.sampled_from(["#", "##", "\n", "<EOR>", "$$$"]),
)
def test_split_matches_python_bytes_split(spark, pieces, sep):
    body = sep.join(pieces)
    expected = body.encode().split(sep.encode())
    if expected and expected[-1] == b"":
        expected = expected[:-1]
    assert [v.encode() for v in records_of(spark, body, sep)] == expected


@pytest.mark.parametrize("split_bytes", ["7", "64", "134217728"])
def test_parallel_reader_matches_whole_files_for_non_overlapping_separator(spark, scratch, split_bytes):
    # Made-up records with multi-line values, ended by a separator that cannot overlap itself.
    body = "<EOR>".join(f"k{i}$line one\nline {i}" for i in range(40)) + "<EOR>"
    path = Path(scratch) / f"p{split_bytes}.dat"
    path.write_bytes(body.encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        parallel = [r["value"] for r in read_records(spark, str(path), "<EOR>", whole_files=False).orderBy("seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = body.encode().split(b"<EOR>")[:-1]
    assert [v.encode() for v in parallel] == expected


CELLS = "table_name STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, load_id BIGINT, value STRING"


def versioned_cells(spark):
    rows = [("t", f"k{k}", "f", "q", ts, 1, f"{k} {ts}") for k in range(50) for ts in range(1 + k % 3)]
    return spark.createDataFrame(rows + [("t", "k0", "f", None, 1, 1, None), ("t", "k1", "f", "q", 0, 1, "1 0")], CELLS)


@pytest.mark.parametrize("most", [0, 1 << 20])
def test_cells_with_one_version_are_not_shuffled(spark, monkeypatch, most):
    monkeypatch.setattr(versions, "BROADCAST_BYTES", most)
    cells = versioned_cells(spark)
    found, wanted = versions.current_of_single(cells), versions.current_cells(cells)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect())) and found.count() == 51
    assert ("LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)


def test_versions_are_sorted_in_partitions_of_bounded_size(spark):
    steps = versions.current_cells(versioned_cells(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert steps.index("Aggregate") < steps.index("RebalancePartitions")


def test_cells_are_not_sorted_to_find_many_requested_keys(spark, monkeypatch):
    monkeypatch.setattr(versions, "fits_broadcast", lambda keys: False)
    cells = versioned_cells(spark)
    found = versions.restrict_to_keys(cells, cells.filter("row_key = 'k2'"))
    assert found.count() == 3 and "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slots", [1, 7, 1 << 22])
def test_many_requested_keys_find_each_cell_once(spark, monkeypatch, slots):
    monkeypatch.setattr(versions, "fits_broadcast", lambda keys: False)
    monkeypatch.setattr(versions, "KEY_SLOTS", slots)
    cells = versioned_cells(spark)
    wanted = cells.filter("row_key IN ('k2', 'k5', 'k0')")
    found = versions.restrict_to_keys(cells, wanted.unionByName(wanted), on=versions.CELL_KEY)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.filter("qualifier IS NOT NULL").collect()))
    # Cells without a requested key are dropped before the shuffle.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 2


def test_versions_of_a_hot_cell_are_dealt_out_after_a_join_by_key(spark):
    cells = spark.createDataFrame([("t", "hot", "f", "q", ts, 1, str(ts)) for ts in range(2000)], CELLS)
    found = versions.current_cells(cells, gathered=True)
    assert [(r["ts"], r["value"]) for r in found.collect()] == [(1999, "1999")]
    steps = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"hash\(table_name#\d+, .*ts#\d+L, load_id#\d+L, value#\d+, 42\) AS _spread", steps)
