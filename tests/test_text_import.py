"""Loading text files end to end: the loader's documented cases and sample files."""

from __future__ import annotations

import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellar.functions.spec import SpecError
from cellar.operators.mapping import Record, RefusedRecord, row_mapper
from cellar.plans import text_import
from cellar.plans.mappers import labelled_fields
from cellar.plans.text_import import import_or_set_aside, import_text
from cellar.sources.records import locate_records, scan_records
from cellar.tables import CellTables, read_bulk


def write(folder: Path, name: str, text: str) -> str:
    path = folder / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def current_values(store: CellTables, table: str) -> dict[str, list[str]]:
    rows = store.scan(table).orderBy("row_key", "family", "qualifier").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["row_key"], []).append(r["value"])
    return out


@pytest.fixture
def store(spark, scratch):
    s = CellTables(spark, f"{scratch}/store")
    s.create("t", ["cf"])
    return s


CASES = [
    # record sep, field sep, input, spec, expected key -> values
    ("#", "$", "KEY1$VALUE\n1#KEY2$VALUE2#\nKEY3$VALUE3", "HBASE_ROW_KEY,cf:cq",
     {"KEY1": ["VALUE\n1"], "KEY2": ["VALUE2"], "\nKEY3": ["VALUE3"]}),
    ("###", "$$$", "KEY1$$$VALUE\n1###KEY2$$$VALUE2###\nKEY3$$$VALUE3", "HBASE_ROW_KEY,cf:cq",
     {"KEY1": ["VALUE\n1"], "KEY2": ["VALUE2"], "\nKEY3": ["VALUE3"]}),
    ("###", "$$$", "KEY1$$$VALUEa$$$VALUEb\n###KEY2$$$VALUE2$$$VALUE2b###\nKEY3$$$VALUE3$$$VALUE3b",
     "HBASE_ROW_KEY,cf:cq,cf:cq2",
     {"KEY1": ["VALUEa", "VALUEb\n"], "KEY2": ["VALUE2", "VALUE2b"], "\nKEY3": ["VALUE3", "VALUE3b"]}),
    ("#", ".", "KEY1.VALUE1#KEY2.VALUE2#KEY3.VALUE3a\nVALUE3b#KEY4.VALUE4\n", "HBASE_ROW_KEY,cf:cq",
     {"KEY1": ["VALUE1"], "KEY2": ["VALUE2"], "KEY3": ["VALUE3a\nVALUE3b"], "KEY4": ["VALUE4\n"]}),
    ("#", "...", "KEY1...VALUE1#KEY2...VALUE2#KEY3...VALUE3a\nVALUE3b#KEY4...VALUE4\n", "HBASE_ROW_KEY,cf:cq",
     {"KEY1": ["VALUE1"], "KEY2": ["VALUE2"], "KEY3": ["VALUE3a\nVALUE3b"], "KEY4": ["VALUE4\n"]}),
    ("###", "...", "KEY1...VALUE1###KEY2...VALUE2###KEY3...VALUE3a\nVALUE3b###KEY4...VALUE4\n", "HBASE_ROW_KEY,cf:cq",
     {"KEY1": ["VALUE1"], "KEY2": ["VALUE2"], "KEY3": ["VALUE3a\nVALUE3b"], "KEY4": ["VALUE4\n"]}),
    ("###", "...",
     "KEY1...VALUE1a...VALUE1b###KEY2...VALUE2a...VALUE2b###KEY3...VALUE3a...\nVALUE3b###KEY4...VALUE4a...VALUE4b\n",
     "HBASE_ROW_KEY,cf:cqA,cf:cqB",
     {"KEY1": ["VALUE1a", "VALUE1b"], "KEY2": ["VALUE2a", "VALUE2b"], "KEY3": ["VALUE3a", "\nVALUE3b"],
      "KEY4": ["VALUE4a", "VALUE4b\n"]}),
]


@pytest.mark.parametrize("record_sep,field_sep,text,spec,expected", CASES)
def test_documented_inputs(spark, store, scratch, record_sep, field_sep, text, spec, expected):
    path = write(Path(scratch), "in.dat", text)
    result = import_text(spark, path, spec, store=store, table="t", field_sep=field_sep, record_sep=record_sep, ts=1)
    assert current_values(store, "t") == expected
    assert result.bad_records == 0
    assert result.cells == sum(len(v) for v in expected.values())


def test_plain_line_source(spark, store, scratch):
    path = write(Path(scratch), "in.txt", "KEY1$VALUE1\nKEY2$VALUE2\nKEY3$VALUE3")
    import_text(spark, path, "HBASE_ROW_KEY,cf:cq", store=store, table="t", field_sep="$", source="lines", ts=1)
    assert current_values(store, "t") == {"KEY1": ["VALUE1"], "KEY2": ["VALUE2"], "KEY3": ["VALUE3"]}


def test_other_spark_source_feeds_the_same_pipeline(spark, store, scratch):
    path = write(Path(scratch), "in.txt", "KEY1$VALUE1\nKEY2$VALUE2\nKEY3$VALUE3")
    import_text(
        spark, path, "HBASE_ROW_KEY,cf:cq", store=store, table="t", field_sep="$", source="format",
        source_format="text", ts=1,
    )
    assert current_values(store, "t") == {"KEY1": ["VALUE1"], "KEY2": ["VALUE2"], "KEY3": ["VALUE3"]}


def test_bulk_output_is_key_sorted(spark, scratch):
    path = write(Path(scratch), "in.dat", "KEY1$VALUE\n1#KEY2$VALUE2#\nKEY3$VALUE3")
    out = f"{scratch}/bulk"
    result = import_text(spark, path, "HBASE_ROW_KEY,cf:cq", field_sep="$", record_sep="#", ts=1, bulk_output=out)
    assert result.cells == 3
    assert (Path(out) / "family=cf").is_dir()
    cells = read_bulk(spark, out)
    # Within each file rows are sorted by key, and files cover disjoint key ranges.
    per_file = cells.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("row_key").alias("lo"), F.max("row_key").alias("hi"), F.collect_list("row_key").alias("keys")
    ).collect()
    for r in per_file:
        assert r["keys"] == sorted(r["keys"])
    spans = sorted((r["lo"], r["hi"]) for r in per_file)
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo
    assert sorted(r["row_key"] for r in cells.collect()) == ["\nKEY3", "KEY1", "KEY2"]
    with pytest.raises(Exception):
        import_text(spark, path, "HBASE_ROW_KEY,cf:cq", field_sep="$", record_sep="#", ts=1, bulk_output=out)


def test_skip_mode_counts_and_reports_bad_records(spark, store, scratch):
    # Record 1 has too many fields, record 2 none; record 3 is short but good.
    text = "k0$a$b#k1$1$2$3#nodelim#k3$x"
    path = write(Path(scratch), "in.dat", text)
    result = import_text(spark, path, "HBASE_ROW_KEY,cf:a,cf:b", store=store, table="t", field_sep="$", record_sep="#", ts=5)
    assert (result.records, result.good_records, result.bad_records, result.cells) == (4, 2, 2, 3)
    rejects = {r["record_no"]: r for r in result.rejects.collect()}
    assert rejects[1]["error"] == "Excessive columns" and rejects[1]["value"] == "k1$1$2$3"
    assert (rejects[1]["start_offset"], rejects[1]["end_offset"]) == (7, 16)
    assert rejects[2]["error"] == "No delimiter"
    assert current_values(store, "t") == {"k0": ["a", "b"], "k3": ["x"]}


def test_reloading_the_same_input_changes_nothing(spark, store, scratch):
    path = write(Path(scratch), "in.dat", "k1$a$b#k2$c#k1$d")
    args = dict(store=store, table="t", field_sep="$", record_sep="#", ts=9)
    import_text(spark, path, "HBASE_ROW_KEY,cf:a,cf:b", **args)
    first = sorted(tuple(r) for r in store.scan("t").collect())
    import_text(spark, path, "HBASE_ROW_KEY,cf:a,cf:b", **args)
    assert sorted(tuple(r) for r in store.scan("t").collect()) == first
    assert store.count_rows("t").first()["row_count"] == 2


def test_later_record_wins_within_one_load(spark, store, scratch):
    path = write(Path(scratch), "dup.dat", "k$zzz#k$aaa#j$1")
    import_text(spark, path, "HBASE_ROW_KEY,cf:a", store=store, table="t", field_sep="$", record_sep="#", ts=3)
    assert current_values(store, "t") == {"j": ["1"], "k": ["aaa"]}


def test_strict_mode_writes_nothing_on_a_bad_record(spark, store, scratch):
    path = write(Path(scratch), "in.dat", "k0$a#k1$b#broken")
    with pytest.raises(Exception) as err:
        import_text(spark, path, "HBASE_ROW_KEY,cf:a", store=store, table="t", field_sep="$", record_sep="#", on_bad="fail", ts=1)
    assert "No delimiter" in str(err.value)
    assert store.scan("t").count() == 0
    clean = write(Path(scratch), "clean.dat", "k0$a#k1$b")
    result = import_text(spark, clean, "HBASE_ROW_KEY,cf:a", store=store, table="t", field_sep="$", record_sep="#", on_bad="fail", ts=1)
    assert result.cells == 2


def test_labels_are_stripped_from_values(spark, scratch):
    # Made up for the test: three sensor reports, a label before each value.
    reports = ["station-7\nTEMP 21.5\nNOTE\nWIND north east", "station-9\nTEMP\nNOTE check battery", "station-4\nTEMP -3\nNOTE x y\nWIND"]
    path = write(Path(scratch), "reports.dat", "\n\n".join(reports))
    store = CellTables(spark, f"{scratch}/reports")
    store.create("stations", ["r"])
    result = import_text(spark, path, "HBASE_ROW_KEY,r:temp,r:note,r:wind", store=store, table="stations",
                         field_sep="\n", record_sep="\n\n", strip_until=" ", ts=1)
    assert result.cells == 8
    assert current_values(store, "stations") == {
        "station-4": ["x y", "-3", ""], "station-7": ["", "21.5", "north east"], "station-9": ["check battery", ""],
    }


def test_the_later_file_wins_a_cell_that_two_files_write(spark, store, scratch):
    write(Path(scratch), "a.dat", "x$1#y$1#k$old")
    write(Path(scratch), "b.dat", "k$new")
    import_text(spark, f"{scratch}/*.dat", "HBASE_ROW_KEY,cf:a", store=store, table="t", field_sep="$", record_sep="#", ts=3)
    assert current_values(store, "t")["k"] == ["new"]


def test_records_that_a_mapper_refuses_are_counted_and_left_out(spark, store, scratch):
    path = write(Path(scratch), "in.dat", "k$1#j$x#i$2")

    def numbers_only(records):
        value = F.get("fields", 1)
        return records.select(
            "row_key", F.lit("cf").alias("family"), F.lit("n").alias("qualifier"), value.alias("value"),
            F.when(~value.rlike("^[0-9]+$"), "Not a number").alias("error"),
        )

    args = dict(store=store, table="t", field_sep="$", record_sep="#", ts=1, mapper=numbers_only)
    result = import_text(spark, path, "HBASE_ROW_KEY,cf:n", **args)
    assert (result.records, result.bad_records, result.cells) == (3, 1, 2)
    assert current_values(store, "t") == {"k": ["1"], "i": ["2"]}
    with pytest.raises(Exception, match="Not a number"):
        import_text(spark, path, "HBASE_ROW_KEY,cf:n", on_bad="fail", **args)


def test_spec_is_checked_before_reading(spark, store, scratch):
    path = write(Path(scratch), "in.dat", "k$v")
    with pytest.raises(SpecError):
        import_text(spark, path, "cf:a,cf:b", store=store, table="t", field_sep="$", record_sep="#")
    with pytest.raises(SpecError):
        import_text(spark, path, "HBASE_ROW_KEY,zz:a", store=store, table="t", field_sep="$", record_sep="#")
    with pytest.raises(SpecError):
        import_text(spark, path, "HBASE_ROW_KEY,cf:a", store=store, table="t", field_sep="", record_sep="#")


@pytest.mark.parametrize("split", [4, 7, 1000])
def test_records_do_not_depend_on_how_files_are_divided(spark, scratch, split):
    # Made up for the test: stray bytes, parts of a separator, empty records, mixed line ends.
    marked = b"k\xfe<F>a<EO<EOR><EOR>b<<F>\xc3\xa9<EOR>last"
    Path(scratch, "a.dat").write_bytes(marked)
    Path(scratch, "b.dat").write_bytes(marked + b"<EOR>")
    Path(scratch, "c.txt").write_bytes(b"one\r\ntwo\rthree\n\r\n\xfefour\r")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        found = {}
        for name, sep in (("a.dat", "<EOR>"), ("b.dat", "<EOR>"), ("c.txt", None)):
            rows = locate_records(scan_records(spark, f"{scratch}/{name}", sep), carry=["value"]).orderBy("record_no").collect()
            found[name] = [(r["record_no"], r["end_offset"], r["value"].encode("latin-1")) for r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    records = [(0, 14, b"k\xfe<F>a<EO"), (1, 19, b""), (2, 31, b"b<<F>\xc3\xa9")]
    assert found["a.dat"] == [*records, (3, 35, b"last")]
    assert found["b.dat"] == [*records, (3, 40, b"last")]
    assert found["c.txt"] == [(0, 5, b"one"), (1, 9, b"two"), (2, 15, b"three"), (3, 17, b""), (4, 23, b"\xfefour")]


def test_keys_and_values_keep_bytes_that_are_not_utf8(spark, store, scratch):
    Path(scratch, "in.dat").write_bytes(b"k\xfe$x=\xe9=#\xc3\xa9$y=\xff")
    import_text(spark, f"{scratch}/in.dat", "HBASE_ROW_KEY,cf:a", store=store, table="t", field_sep="$", record_sep="#",
                strip_until="=", ts=1)
    rows = store.scan("t").select(F.col("row_key").cast("binary"), F.col("value").cast("binary")).collect()
    assert {bytes(k): bytes(v) for k, v in rows} == {b"k\xfe": b"\xe9=", b"\xc3\xa9": b"\xff"}


def test_files_with_a_bad_record_are_set_aside_whole(spark, store, scratch):
    # Made up for the test: a clean file, one with two bad records, an empty one.
    bodies = {"a": b"k$1#j$2#", "b": b"i$3##h$4$5\xff#", "c": b""}
    for name, body in bodies.items():
        Path(scratch, f"{name}.dat").write_bytes(body)
    report = import_or_set_aside(spark, f"{scratch}/*.dat", "HBASE_ROW_KEY,cf:a", f"{scratch}/aside", store=store, table="t",
                                 field_sep="$", record_sep="#", ts=1)
    rows = {r["path"][-5]: tuple(r)[1:] for r in report.collect()}
    assert rows == {"a": (True, 2, None, None, None), "b": (False, 0, 5, "No delimiter", b""), "c": (True, 0, None, None, None)}
    assert current_values(store, "t") == {"k": ["1"], "j": ["2"]}
    assert [bytes(r["content"]) for r in spark.read.parquet(f"{scratch}/aside").collect()] == [bodies["b"]]


def plain_records(data: bytes, sep: str | None) -> list[tuple[int, int, int, bytes]]:
    """(number, start, end, value) of every record, found from left to right."""
    found, at = [], 0
    for end in re.finditer(rb"\r\n|\r|\n" if sep is None else re.escape(sep.encode()), data):
        found.append((len(found), at, end.end(), data[at : end.start()]))
        at = end.end()
    return found + ([(len(found), at, len(data), data[at:])] if at < len(data) else [])


@pytest.mark.parametrize("split,whole_bytes", [(4, 0), (11, 20), (1 << 20, 1 << 20)])
@pytest.mark.parametrize("sep,letters", [("###", b"#ab"), ("\n\n", b"\nx\xff"), ("abcab", b"abc"), (None, b"\r\na"), ("<E>", b"<E>")])
def test_any_separator_at_any_block_border(spark, scratch, sep, letters, split, whole_bytes):
    # Made up for the test: random bytes, some after a byte order mark, some compressed.
    draw, files = random.Random(7), {"mark.dat": b"\xef\xbb\xbf", "empty.dat": b""}
    for k in range(12):
        files[f"{k}.dat"] = b"\xef\xbb\xbf" * (k % 3 == 0) + bytes(draw.choices(letters, k=draw.randint(0, 50)))
    files["c.dat.gz"] = files["3.dat"]
    for name, data in files.items():
        Path(scratch, name).write_bytes(gzip.compress(data) if name.endswith("gz") else data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        rows = locate_records(scan_records(spark, scratch, sep, whole_bytes), carry=["value"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {name: [] for name in files}
    for r in rows:
        found[r["path"].rsplit("/", 1)[1]].append((r["record_no"], r["start_offset"], r["end_offset"], r["value"].encode("latin-1")))
    assert {name: sorted(records) for name, records in found.items()} == {name: plain_records(data, sep) for name, data in files.items()}


def test_marked_and_compressed_files_keep_keys_and_offsets(spark, store, scratch):
    # Made up for the test: a key behind a byte order mark, and 500 records in a small compressed file.
    Path(scratch, "a.dat").write_bytes(b"\xef\xbb\xbfk$1#j$2#")
    many = b"".join(b"m%04d$same#" % k for k in range(500))
    args = dict(store=store, table="t", field_sep="$", record_sep="#", ts=1, keep_offsets=True)
    import_text(spark, f"{scratch}/a.dat", "HBASE_ROW_KEY,cf:a", **args)
    Path(scratch, "b.dat.gz").write_bytes(gzip.compress(many))
    import_text(spark, f"{scratch}/b.dat.gz", "HBASE_ROW_KEY,cf:a", **args)
    ends = {bytes(k): end for k, end in store.versions("t").select(F.col("row_key").cast("binary"), "file_id").collect()}
    assert ends == {b"\xef\xbb\xbfk": 7, b"j": 11} | {b"m%04d" % k: 11 * (k + 1) for k in range(500)}


def test_row_wise_code_maps_refuses_and_reports(spark, store, scratch):
    def decoded(record: Record):
        """Row-wise user code: text in either encoding; refuses records that hold a bell character."""
        if b"\a" in record.value:
            raise RefusedRecord("Bell")
        try:
            fields = [f.decode() for f in record.fields]
        except UnicodeDecodeError:
            fields = [f.decode("latin-1") for f in record.fields]
        for entry in record.entries:
            if entry["position"] < len(fields):
                yield fields[record.key_index], entry["family"], entry["qualifier"], fields[entry["position"]]

    # Made up for the test: one key in two encodings, a refused record, one without a separator.
    Path(scratch, "a-5.dat").write_bytes("é$1#b$\a#lone#c$3".encode())
    Path(scratch, "b-6.dat").write_bytes(b"\xe9$2#d$")
    args = dict(store=store, table="t", field_sep="$", record_sep="#", mapper=row_mapper(decoded))
    stamp = F.regexp_extract("path", r"(\d)\.dat$", 1)
    result = import_text(spark, f"{scratch}/*.dat", "HBASE_ROW_KEY,cf:a", ts=stamp, **args)
    assert (result.records, result.good_records, result.bad_records, result.cells) == (6, 4, 2, 4)
    found = {(r["row_key"], r["ts"], r["value"]) for r in store.scan("t").collect()}
    assert found == {("é", 6, "2"), ("c", 5, "3"), ("d", 6, "")}
    rejects = sorted((r["record_no"], r["start_offset"], r["end_offset"], r["error"], r["value"]) for r in result.rejects.collect())
    assert rejects == [(1, 5, 9, "Bell", "b$\a"), (2, 9, 14, "No delimiter", "lone")]
    write(Path(scratch), "c-7.txt", "g$1#h$\a")
    with pytest.raises(Exception, match="Bell"):
        import_text(spark, f"{scratch}/c-7.txt", "HBASE_ROW_KEY,cf:a", on_bad="fail", ts=7, **args)
    assert store.get("t", ["g"]).count() == 0


def test_one_mapper_serves_text_files_and_delivered_files(spark, store, scratch):
    path = write(Path(scratch), "in.dat", "k$x=1$y=2#j$=3")
    result = import_text(spark, path, "HBASE_ROW_KEY,cf:a,cf:b", store=store, table="t", field_sep="$", record_sep="#", strip_until="=",
                         ts=1, mapper=labelled_fields)
    assert {(r["row_key"], r["qualifier"], r["value"]) for r in store.scan("t").collect()} == {("k", "x", "1"), ("k", "y", "2")}
    assert [r["error"] for r in result.rejects.collect()] == ["Unlabelled field"]


def test_records_of_a_hadoop_input_format(spark, store, scratch):
    # The format is named by its class; its keys are where lines begin in the file.
    path = write(Path(scratch), "in.txt", "KEY1$VALUE1\nKEY2\nKEY3$VALUE3")
    result = import_text(
        spark, path, "HBASE_ROW_KEY,cf:cq", store=store, table="t", field_sep="$", ts=1,
        source="hadoop", source_format="org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
    )
    assert current_values(store, "t") == {"KEY1": ["VALUE1"], "KEY3": ["VALUE3"]}
    assert {r["row_key"]: r["file_id"] for r in store.versions("t").collect()} == {"KEY1": 0, "KEY3": 17}
    assert [(r["start_offset"], r["error"], r["value"]) for r in result.rejects.collect()] == [(12, "No delimiter", "KEY2")]


def plan(df, kind: str = "optimizedPlan") -> str:
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_cells_of_an_import_are_written_without_a_shuffle_and_in_key_order(spark, scratch, store, monkeypatch):
    text = "".join(f"{k * 7919 % 1000:03}$a{k}$b{k}\n" for k in range(1000))
    path, rows = write(Path(scratch), "in.txt", text), []
    monkeypatch.setattr(store, "_write_files", lambda cells, f=store._write_files: rows.append(cells) or f(cells))
    import_text(spark, path, "HBASE_ROW_KEY,cf:a,cf:b", store=store, table="t", field_sep="$")
    assert "Exchange hashpartitioning" not in plan(rows[0], "executedPlan") and "Rebalance" not in plan(rows[0])
    files = store.versions("t").select(F.input_file_name().alias("file"), "row_key").collect()
    keys = [(r["file"], r["row_key"]) for r in files]
    assert len(keys) == 2000 and keys == sorted(keys)


def test_bulk_output_moves_records_instead_of_cells(spark, scratch, monkeypatch):
    path, given = write(Path(scratch), "in.txt", "k2$a$b\nk1$c$d\n"), []
    monkeypatch.setattr(text_import, "write_bulk", lambda cells, *a, f=text_import.write_bulk, **b: given.append(cells) or f(cells, *a, **b))
    import_text(spark, path, "HBASE_ROW_KEY,cf:a,cf:b", field_sep="$", bulk_output=f"{scratch}/bulk")
    steps = plan(given[0])
    # A plan starts with its last step.
    assert steps.index("Generate") < steps.index("RepartitionByExpression")
    assert [r["value"] for r in read_bulk(spark, f"{scratch}/bulk").orderBy("row_key", "qualifier").collect()] == ["c", "d", "a", "b"]
