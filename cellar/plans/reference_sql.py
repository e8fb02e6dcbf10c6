"""Reference SQL (DuckDB dialect) stating what each job over the input tables returns.

The tables are expected as views named ``text_files``, ``load_specs``,
``table_families``, ``table_cells`` and ``row_lookups``.  The SQL is written
independently of the Spark plans, as a second statement of the same rules,
and the test suite compares every job with it.  Shared steps are common table
expressions; each constant below is one complete query.
"""

from __future__ import annotations

# Spec entries: split on ',', trim spaces and tabs, split at the first ':'.
_ENTRIES = r"""
entry_raw AS (
    SELECT spec_id, target, (generate_subscripts(parts, 1) - 1)::INTEGER AS position, unnest(parts) AS raw
    FROM (SELECT spec_id, target, string_split(columns, ',') AS parts FROM load_specs)
),
entries AS (
    SELECT spec_id, target, position,
           e = 'HBASE_ROW_KEY' AS is_key,
           CASE WHEN e <> 'HBASE_ROW_KEY' THEN split_part(e, ':', 1) END AS family,
           CASE WHEN e <> 'HBASE_ROW_KEY'
                THEN CASE WHEN strpos(e, ':') > 0 THEN substr(e, strpos(e, ':') + 1) ELSE '' END END AS qualifier
    FROM (SELECT *, trim(raw, ' ' || chr(9)) AS e FROM entry_raw)
)"""

# Spec checks in order; the first failure is the reason.
_CHECKED = (
    _ENTRIES
    + r""",
shape AS (
    SELECT e.spec_id,
           count(*) AS width,
           sum(CASE WHEN e.is_key THEN 1 ELSE 0 END) AS n_keys,
           min(CASE WHEN e.is_key THEN e.position END) AS key_index,
           sum(CASE WHEN NOT e.is_key THEN 1 ELSE 0 END) AS n_values,
           count(DISTINCT CASE WHEN NOT e.is_key THEN e.family || chr(1) || e.qualifier END) AS n_distinct,
           sum(CASE WHEN NOT e.is_key AND e.family = '' THEN 1 ELSE 0 END) AS n_empty_family,
           sum(CASE WHEN NOT e.is_key AND d.family IS NULL THEN 1 ELSE 0 END) AS n_undeclared
    FROM entries e
    LEFT JOIN (SELECT DISTINCT table_name, family FROM table_families) d
      ON d.table_name = e.target AND d.family = e.family
    GROUP BY e.spec_id
),
checked AS (
    SELECT s.*, sh.width, sh.key_index,
           CASE WHEN s.record_sep = '' OR s.field_sep = '' THEN 'Empty separator'
                WHEN sh.n_keys <> 1 THEN 'Must specify exactly one column as HBASE_ROW_KEY'
                WHEN sh.width < 2 THEN 'One or more columns in addition to the row key are required'
                WHEN sh.n_distinct < sh.n_values THEN 'Duplicate column'
                WHEN sh.n_empty_family > 0 THEN 'Empty family'
                WHEN s.target NOT IN (SELECT table_name FROM table_families) THEN 'Unknown table'
                WHEN sh.n_undeclared > 0 THEN 'Undeclared family'
           END AS reason,
           CASE WHEN s.on_bad = 'fail' THEN 'fail' ELSE 'skip' END AS policy
    FROM load_specs s JOIN shape sh USING (spec_id)
),
valid AS (SELECT * FROM checked WHERE reason IS NULL)"""
)


def _records(specs: str) -> str:
    """Records of the files of ``specs`` with the terminator length of each."""
    return rf""",
pieces AS (
    SELECT f.file_id, f.path, f.written_at, f.arrived_at, f.body, s.*,
           CASE WHEN s.source = 'lines' THEN regexp_split_to_array(f.body, '\r\n|\r|\n')
                ELSE string_split(f.body, s.record_sep) END AS parts,
           CASE WHEN s.source = 'lines' THEN regexp_extract_all(f.body, '\r\n|\r|\n') END AS breaks
    FROM text_files f JOIN {specs} s USING (spec_id)
    WHERE s.source = 'lines' OR s.record_sep <> ''
),
kept AS (
    SELECT *, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS recs FROM pieces
),
records AS (
    SELECT * EXCLUDE (body, recs), unnest(recs) AS value, (generate_subscripts(recs, 1) - 1)::INTEGER AS record_no
    FROM kept
),
ended AS (
    SELECT *,
           CASE WHEN source = 'lines' THEN coalesce(strlen(breaks[record_no + 1]), 0)
                WHEN record_no < len(parts) - 1 THEN strlen(record_sep) ELSE 0 END AS end_bytes
    FROM records
),
offsets AS (
    SELECT *,
           sum(strlen(value) + end_bytes) OVER (PARTITION BY file_id ORDER BY record_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS end_offset
    FROM ended
)"""


_CLASSIFIED = (
    _CHECKED
    + _records("valid")
    + r""",
parsed AS (SELECT *, string_split(value, field_sep) AS fields FROM offsets),
classified AS (
    SELECT *, len(fields) AS n_fields,
           CASE WHEN len(fields) = 1 THEN 'No delimiter'
                WHEN len(fields) > width THEN 'Excessive columns'
                WHEN len(fields) <= key_index THEN 'No row key' END AS error,
           fields[key_index + 1] AS row_key,
           coalesce(stamp_ts, epoch_ms(written_at)) AS ts
    FROM parsed
),
file_bad AS (SELECT file_id, count(error) AS n_bad FROM classified GROUP BY file_id),
cells AS (
    SELECT c.target AS table_name, c.file_id, c.record_no, c.row_key, e.family, e.qualifier, e.position, c.ts,
           c.policy, c.bulk_output, c.arrived_at, c.spec_id,
           CASE WHEN c.strip_until IS NULL THEN c.fields[e.position + 1]
                WHEN strpos(c.fields[e.position + 1], c.strip_until) > 0
                THEN substr(c.fields[e.position + 1], strpos(c.fields[e.position + 1], c.strip_until) + length(c.strip_until))
                ELSE '' END AS value
    FROM classified c
    JOIN entries e ON e.spec_id = c.spec_id AND NOT e.is_key AND e.position < c.n_fields
    WHERE c.error IS NULL
),
written AS (
    SELECT c.* FROM cells c JOIN file_bad b USING (file_id)
    WHERE c.bulk_output IS NULL AND (c.policy = 'skip' OR b.n_bad = 0)
),
versions AS (
    SELECT table_name, row_key, family, qualifier, ts, value, 0 AS phase, load_id AS load, 0 AS file, 0 AS rec
    FROM table_cells
    UNION ALL
    SELECT table_name, row_key, family, qualifier, ts, value, 1, epoch_us(arrived_at), file_id, record_no
    FROM written
),
upserted AS (
    SELECT table_name, row_key, family, qualifier, ts, value FROM versions
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY ts DESC, phase DESC, load DESC, file DESC, rec DESC, value DESC) = 1
)"""
)

_ALL_RECORDS = _CHECKED + _records("load_specs")

_STORED_CURRENT = r"""
stored_current AS (
    SELECT table_name, row_key, family, qualifier, ts, value FROM table_cells
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) = 1
)"""

PARSE_COLUMN_SPEC_SQL = (
    "WITH" + _ENTRIES + "\nSELECT spec_id, position, is_key, family, qualifier FROM entries"
)

VALIDATE_LOAD_SPECS_SQL = "WITH" + _CHECKED + "\nSELECT spec_id, reason IS NULL AS valid, reason FROM checked"

READ_RECORDS_SQL = (
    "WITH" + _ALL_RECORDS + "\nSELECT file_id, record_no, value FROM records WHERE source = 'separator'"
)

READ_RECORDS_BINARY_SQL = (
    "WITH" + _ALL_RECORDS + "\nSELECT file_id, record_no, encode(value) AS value FROM records WHERE source = 'separator'"
)

READ_LINE_SOURCE_SQL = "WITH" + _ALL_RECORDS + "\nSELECT file_id, record_no, value FROM records WHERE source = 'lines'"

RECORD_OFFSETS_SQL = (
    "WITH"
    + _ALL_RECORDS
    + "\nSELECT file_id, record_no, end_offset - strlen(value) - end_bytes AS start_offset, end_offset FROM offsets"
)

SPLIT_FIELDS_SQL = (
    "WITH"
    + _ALL_RECORDS
    + "\nSELECT file_id, record_no, string_split(value, field_sep) AS fields FROM records WHERE field_sep <> ''"
)

CLASSIFY_BAD_RECORDS_SQL = (
    "WITH" + _CLASSIFIED + "\nSELECT file_id, record_no, n_fields::INTEGER AS n_fields, error FROM classified"
)

EXTRACT_ROW_KEY_SQL = "WITH" + _CLASSIFIED + "\nSELECT file_id, record_no, row_key FROM classified WHERE error IS NULL"

SKIP_BAD_RECORDS_SQL = (
    "WITH" + _CLASSIFIED + "\nSELECT file_id, record_no, value FROM classified WHERE error IS NULL AND policy = 'skip'"
)

FAIL_ON_BAD_RECORDS_SQL = (
    "WITH"
    + _CLASSIFIED
    + r""",
strict_files AS (SELECT f.file_id FROM text_files f JOIN valid v USING (spec_id) WHERE v.policy = 'fail'),
firsts AS (
    SELECT file_id, min(record_no) AS first_bad_record FROM classified WHERE error IS NOT NULL GROUP BY file_id
)
SELECT s.file_id, f.first_bad_record IS NOT NULL AS failed, f.first_bad_record, c.error AS first_error
FROM strict_files s
LEFT JOIN firsts f USING (file_id)
LEFT JOIN classified c ON c.file_id = f.file_id AND c.record_no = f.first_bad_record"""
)

REJECT_REPORT_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT file_id, path, record_no, end_offset - strlen(value) - end_bytes AS start_offset, end_offset, error, value
FROM classified WHERE error IS NOT NULL AND policy = 'skip'"""
)

COUNT_BAD_RECORDS_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT v.spec_id, coalesce(count(c.error), 0)::BIGINT AS bad_records
FROM valid v LEFT JOIN classified c USING (spec_id)
WHERE v.policy = 'skip'
GROUP BY v.spec_id"""
)

BAD_RECORDS_BY_REASON_SQL = (
    "WITH"
    + _CLASSIFIED
    + "\nSELECT spec_id, error, count(error)::BIGINT AS records FROM classified GROUP BY 1, 2 HAVING count(error) > 0"
)

REPEATED_KEYS_PER_FILE_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT file_id, row_key, count(*)::BIGINT AS records FROM classified WHERE error IS NULL
GROUP BY ALL HAVING count(*) >= 2"""
)

UNPIVOT_TO_CELLS_SQL = "WITH" + _CLASSIFIED + "\nSELECT file_id, record_no, row_key, family, qualifier, value FROM cells"

STRIP_VALUE_PREFIX_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT c.file_id, c.record_no, c.family, c.qualifier, c.value
FROM cells c JOIN valid v USING (spec_id) WHERE v.strip_until IS NOT NULL"""
)

STAMP_CELL_VERSIONS_SQL = (
    "WITH"
    + _CHECKED
    + """
SELECT f.file_id, coalesce(v.stamp_ts, epoch_ms(f.written_at)) AS ts FROM text_files f JOIN valid v USING (spec_id)"""
)

ASSEMBLE_ROW_MUTATIONS_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT k.file_id, k.record_no, k.row_key, k.ts,
       coalesce(list({'family': c.family, 'qualifier': c.qualifier, 'value': c.value} ORDER BY c.position)
                FILTER (WHERE c.family IS NOT NULL), []) AS cells
FROM classified k LEFT JOIN cells c USING (file_id, record_no)
WHERE k.error IS NULL
GROUP BY k.file_id, k.record_no, k.row_key, k.ts"""
)

MAP_COLUMNS_WIDE_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT file_id, record_no, fields[1] AS row_key, fields[2] AS cq, fields[3] AS cq2
FROM classified WHERE spec_id = 3 AND error IS NULL"""
)

IMPORT_CELLS_SQL = (
    "WITH"
    + _CLASSIFIED
    + "\nSELECT table_name, file_id, record_no, row_key, family, qualifier, ts, value FROM written"
)

IMPORT_STRICT_SQL = (
    "WITH"
    + _CLASSIFIED
    + "\nSELECT file_id, record_no, row_key, family, qualifier, ts, value FROM written WHERE policy = 'fail'"
)

IMPORT_WIKI_LINKS_SQL = (
    "WITH"
    + _CLASSIFIED
    + r""",
revisions AS (
    SELECT file_id, record_no, ts, value AS links, string_split(row_key, ' ') AS line
    FROM written WHERE spec_id = 1 AND family = 'm' AND qualifier = 'main'
),
links AS (
    SELECT DISTINCT file_id, record_no, line[4] AS row_key, unnest(string_split(links, ' ')) AS qualifier, ts, line[3] AS value
    FROM revisions WHERE len(line) = 7 AND line[1] = 'REVISION' AND NOT list_contains(line, '')
)
SELECT file_id, record_no, row_key, 'm' AS family, qualifier, ts, value FROM links WHERE qualifier <> ''"""
)

IMPORT_JOB_COUNTS_SQL = (
    "WITH"
    + _CLASSIFIED
    + r""",
per_file AS (
    SELECT file_id, count(*) AS records, count(error) AS bad_records FROM classified GROUP BY file_id
),
cell_counts AS (SELECT file_id, count(*) AS n_cells FROM cells GROUP BY file_id)
SELECT f.file_id,
       coalesce(p.records, 0)::BIGINT AS records,
       (coalesce(p.records, 0) - coalesce(p.bad_records, 0))::BIGINT AS good_records,
       coalesce(p.bad_records, 0)::BIGINT AS bad_records,
       CASE WHEN v.policy = 'fail' AND coalesce(p.bad_records, 0) > 0 THEN 0
            ELSE coalesce(n.n_cells, 0) END::BIGINT AS cells
FROM text_files f JOIN valid v USING (spec_id)
LEFT JOIN per_file p USING (file_id)
LEFT JOIN cell_counts n USING (file_id)"""
)

IMPORT_UPSERT_TABLE_SQL = "WITH" + _CLASSIFIED + "\nSELECT * FROM upserted"

SCAN_TABLE_CURRENT_SQL = "WITH" + _STORED_CURRENT + "\nSELECT * FROM stored_current"

SCAN_TABLE_WIDE_SQL = (
    "WITH"
    + _STORED_CURRENT
    + """
SELECT table_name, row_key, map_from_entries(list({'k': family || ':' || qualifier, 'v': value})) AS cells
FROM stored_current GROUP BY ALL"""
)

SCAN_TABLE_FAMILY_SQL = (
    "WITH"
    + _STORED_CURRENT
    + """
SELECT row_key, qualifier, ts, value FROM stored_current WHERE table_name = 'sensor_kv' AND family = 'a'"""
)


def _lookup(current: str) -> str:
    return f"""
SELECT l.lookup_id, c.family, c.qualifier, c.ts, c.value
FROM row_lookups l JOIN {current} c
  ON c.table_name = l.table_name AND c.row_key = l.row_key
 AND (l.family IS NULL OR c.family = l.family)
 AND (l.family IS NULL OR l.qualifier IS NULL OR c.qualifier = l.qualifier)"""


GET_ROWS_BY_KEY_SQL = "WITH" + _STORED_CURRENT + _lookup("stored_current")

GET_CELL_VALUE_SQL = (
    "WITH"
    + _STORED_CURRENT
    + """
SELECT l.lookup_id, c.value
FROM row_lookups l LEFT JOIN stored_current c
  ON c.table_name = l.table_name AND c.row_key = l.row_key AND c.family = l.family AND c.qualifier = l.qualifier
WHERE l.family IS NOT NULL AND l.qualifier IS NOT NULL"""
)

COUNT_TABLE_ROWS_SQL = "SELECT table_name, count(DISTINCT row_key)::BIGINT AS row_count FROM table_cells GROUP BY ALL"

IMPORT_THEN_COUNT_ROWS_SQL = (
    "WITH" + _CLASSIFIED + "\nSELECT table_name, count(DISTINCT row_key)::BIGINT AS row_count FROM upserted GROUP BY ALL"
)

IMPORT_THEN_LOOKUP_SQL = "WITH" + _CLASSIFIED + _lookup("upserted")

WIKI_REVISIONS_WIDE_SQL = (
    "WITH"
    + _CLASSIFIED
    + """
SELECT row_key,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'cat') AS cat,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'im') AS im,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'main') AS main,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'talk') AS talk,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'us') AS us,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'us_talk') AS us_talk,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'oth') AS oth,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'exter') AS exter,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'templ') AS templ,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'comm') AS comm,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'minor') AS minor,
       max(value) FILTER (WHERE family = 'm' AND qualifier = 'textdata') AS textdata
FROM upserted WHERE table_name = 'revisions' GROUP BY row_key"""
)

_BULK = r""",
bulk_cells AS (
    SELECT c.* FROM cells c WHERE c.bulk_output IS NOT NULL
)"""

IMPORT_BULK_OUTPUT_SQL = (
    "WITH" + _CLASSIFIED + _BULK + "\nSELECT row_key, family, qualifier, ts, value FROM bulk_cells"
)

BULK_OUTPUT_READ_BACK_SQL = (
    "WITH"
    + _CLASSIFIED
    + _BULK
    + """
SELECT row_key, family, qualifier, ts, value FROM bulk_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY ts DESC, arrived_at DESC, file_id DESC, record_no DESC) = 1"""
)

CREATE_DECLARED_TABLES_SQL = """
SELECT table_name, list(DISTINCT family ORDER BY family) AS families FROM table_families GROUP BY table_name"""

EXPORT_TABLE_SQL = """
SELECT row_key, family, qualifier, ts, value FROM table_cells WHERE table_name = 'revisions'
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY load_id DESC, value DESC) = 1"""

COPY_TABLE_SQL = (
    "WITH"
    + _STORED_CURRENT
    + """
SELECT 'kv_hash_copy' AS table_name, row_key, family, qualifier, ts, value FROM stored_current
WHERE table_name = 'kv_hash'"""
)

RESTORE_TABLE_SQL = (
    "WITH"
    + _STORED_CURRENT
    + """
SELECT 'revisions_restored' AS table_name, row_key, family, qualifier, ts, value FROM stored_current
WHERE table_name = 'revisions'"""
)

REPEAT_DELIVERIES_SQL = """
WITH firsts AS (
    SELECT spec_id, written_at, body, arg_min(file_id, (arrived_at, file_id)) AS first_file_id,
           min(arrived_at) AS first_at
    FROM text_files GROUP BY spec_id, written_at, body
)
SELECT f.file_id, s.first_file_id, (epoch_ms(f.arrived_at) - epoch_ms(s.first_at))::BIGINT AS delay_ms
FROM text_files f JOIN firsts s USING (spec_id, written_at, body)
WHERE f.file_id <> s.first_file_id"""

LATE_DELIVERIES_SQL = """
SELECT file_id, spec_id, path, (epoch_ms(arrived_at) - epoch_ms(written_at))::BIGINT AS delay_ms
FROM text_files WHERE epoch_ms(arrived_at) - epoch_ms(written_at) > 24 * 3600 * 1000"""

HOT_ROW_KEYS_SQL = """
WITH per_key AS (SELECT table_name, row_key, count(*) AS versions FROM table_cells GROUP BY ALL),
totals AS (SELECT table_name, sum(versions) AS total FROM per_key GROUP BY ALL)
SELECT p.table_name, p.row_key, p.versions::BIGINT AS versions, p.versions / t.total AS share
FROM per_key p JOIN totals t USING (table_name) WHERE p.versions / t.total >= 0.01"""

COMPACT_TABLES_SQL = """
WITH single AS (
    SELECT table_name, row_key, family, qualifier, ts, value FROM table_cells
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts ORDER BY load_id DESC, value DESC) = 1
)
SELECT * FROM single
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) <= 3"""

IMPORT_CHANGE_SET_SQL = f"""
WITH earlier AS ({SCAN_TABLE_CURRENT_SQL}), later AS ({IMPORT_UPSERT_TABLE_SQL})
SELECT l.table_name, l.row_key, l.family, l.qualifier, l.ts, e.value AS old_value, l.value AS new_value
FROM later l LEFT JOIN earlier e USING (table_name, row_key, family, qualifier)
WHERE e.value IS DISTINCT FROM l.value"""

# The bulk setting of the input tables is for kv_hash.
LOAD_BULK_OUTPUT_SQL = f"""
WITH stored AS ({SCAN_TABLE_CURRENT_SQL}), bulk AS ({BULK_OUTPUT_READ_BACK_SQL}),
both_sides AS (
    SELECT row_key, family, qualifier, ts, value, 0 AS later FROM stored WHERE table_name = 'kv_hash'
    UNION ALL SELECT row_key, family, qualifier, ts, value, 1 FROM bulk
)
SELECT 'kv_hash' AS table_name, row_key, family, qualifier, ts, value FROM both_sides
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, later DESC) = 1"""

# The bulk setting of the input tables is for kv_hash, which has eight ranges of row keys.
BULK_OUTPUT_BY_RANGE_SQL = f"""
WITH bulk AS ({IMPORT_BULK_OUTPUT_SQL}),
held AS (
    SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS number, count(*) OVER () AS keys
    FROM (SELECT DISTINCT row_key FROM table_cells WHERE table_name = 'kv_hash')
),
starts AS (SELECT range_no, row_key FROM range(8) AS r(range_no) JOIN held ON number = range_no * keys // 8),
placed AS (
    SELECT k.row_key, CAST(coalesce(max(s.range_no), 0) AS INTEGER) AS range_no
    FROM (SELECT DISTINCT row_key FROM bulk) k LEFT JOIN starts s ON s.row_key <= k.row_key
    GROUP BY k.row_key
)
SELECT range_no, row_key, family, qualifier, ts, value FROM bulk JOIN placed USING (row_key)"""

UNDO_LOAD_SQL = """
WITH undone AS (SELECT load_id FROM table_cells GROUP BY load_id ORDER BY count(*) DESC, load_id DESC LIMIT 1),
before AS (
    SELECT table_name, row_key, family, qualifier, ts, value FROM table_cells
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, load_id DESC, value DESC) = 1
),
after AS (
    SELECT table_name, row_key, family, qualifier, ts AS restored_ts, value AS restored_value FROM table_cells
    WHERE load_id <> (SELECT load_id FROM undone)
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, load_id DESC, value DESC) = 1
)
SELECT * FROM before LEFT JOIN after USING (table_name, row_key, family, qualifier)
WHERE ts IS DISTINCT FROM restored_ts OR value IS DISTINCT FROM restored_value"""
