"""DuckDB reference SQL for the inbox: listing, routing, headers and CSV parsing.

The parse is stated the plain way, with a window over each whole file:
a line continues the previous record when the quotes before it are
unbalanced; fields are the pieces after each comma, quoted pieces unquoted.
"""

INBOX_LISTING_SQL = """
SELECT file_name, size_bytes FROM inbox_files WHERE suffix(file_name, '.csv')
"""

_ROUTE = """CASE WHEN contains(lower(file_name), 'store') THEN 'stores'
              WHEN contains(lower(file_name), 'sale') THEN 'sales' END"""

ROUTE_FILE_TYPE_SQL = f"""
SELECT file_name, {_ROUTE} AS entity FROM inbox_files
"""

EXTRACT_BATCH_DATE_SQL = """
SELECT file_name, nullif(regexp_extract(file_name, '[0-9]{8}'), '') AS batch_date FROM inbox_files
"""

_HEADER = """coalesce(contains(lower(l.line), 'store_token') OR contains(lower(l.line), 'transaction_id'), false)"""

DETECT_HEADER_SQL = f"""
SELECT f.file_name, {_HEADER} AS has_header
FROM inbox_files f LEFT JOIN (SELECT * FROM inbox_lines WHERE line_no = 1) l USING (file_name)
"""

_UNQUOTE = """list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(x[2:-2], '""', '"') ELSE x END, ''))"""

_HEADER_NAME = r"""lower(regexp_replace(x, '^ +| +$|\r', '', 'g'))"""

# Column -> (position in a 6-field sales file, in a 7-field sales file, in a 3-field stores file).
_LAYOUT = {
    "store_group": (None, None, 1),
    "store_token": (1, 1, 2),
    "store_name": (None, None, 3),
    "transaction_id": (2, 2, None),
    "receipt_token": (3, 3, None),
    "transaction_time": (4, 4, None),
    "amount": (5, 5, None),
    "user_role": (6, 7, None),
}
_SALES = {"store_token", "transaction_id", "receipt_token", "transaction_time", "amount", "user_role"}
_STORES = {"store_group", "store_token", "store_name"}


def _bind(column: str) -> str:
    six, seven, three = _LAYOUT[column]
    entities = []
    if column in _SALES:
        entities.append("'sales'")
    if column in _STORES:
        entities.append("'stores'")
    layout = "CASE"
    if six is not None:
        layout += f" WHEN p.entity = 'sales' AND p.width = 6 THEN {six}"
    if seven is not None:
        layout += f" WHEN p.entity = 'sales' AND p.width = 7 THEN {seven}"
    if three is not None:
        layout += f" WHEN p.entity = 'stores' THEN {three}"
    layout += " END"
    pos = f"(CASE WHEN p.has_header THEN coalesce(list_position(p.names, '{column}'), 0) ELSE {layout} END)"
    return f"CASE WHEN p.entity IN ({', '.join(entities)}) AND {pos} > 0 THEN r.fields[{pos}] END AS {column}"


PARSED_INBOX = f"""files AS (
  SELECT f.file_name, f.size_bytes, suffix(f.file_name, '.csv') AS candidate, {_ROUTE.replace('file_name', 'f.file_name')} AS entity,
         nullif(regexp_extract(f.file_name, '[0-9]{{8}}'), '') AS batch_date, {_HEADER} AS has_header
  FROM inbox_files f LEFT JOIN (SELECT * FROM inbox_lines WHERE line_no = 1) l USING (file_name)
), routed AS (
  SELECT * FROM files WHERE candidate AND entity IS NOT NULL
), lines AS (
  SELECT i.file_name, i.line_no, regexp_replace(i.line, '\\r$', '') AS line
  FROM inbox_lines i JOIN routed USING (file_name)
), quoted AS (
  SELECT *, length(line) - length(replace(line, '"', '')) AS nq FROM lines
), parity AS (
  SELECT *, coalesce(sum(nq) OVER (PARTITION BY file_name ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS open_before
  FROM quoted
), numbered AS (
  SELECT *, sum(CASE WHEN NOT open_before AND line <> '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
  FROM parity WHERE line <> '' OR open_before
), records AS (
  SELECT file_name, rec, string_agg(line, chr(10) ORDER BY line_no) AS record FROM numbered GROUP BY 1, 2
), oversized AS (
  SELECT DISTINCT file_name FROM (SELECT file_name, rec, count(*) AS n FROM numbered GROUP BY 1, 2) WHERE n > 1000
), balance AS (
  SELECT file_name, sum(nq) % 2 = 0 AND file_name NOT IN (SELECT file_name FROM oversized) AS balanced
  FROM quoted GROUP BY 1
), fielded AS (
  SELECT r.file_name, r.rec, {_UNQUOTE} AS fields, r.rec - CASE WHEN t.has_header THEN 1 ELSE 0 END AS record_no
  FROM records r JOIN routed t USING (file_name)
), heads AS (
  SELECT file_name, list_transform(fields, lambda x: {_HEADER_NAME}) AS names FROM fielded f
  WHERE rec = 1 AND (SELECT has_header FROM routed t WHERE t.file_name = f.file_name)
), stats AS (
  SELECT file_name, count(*) AS n_records, max(len(fields)) AS max_fields, arg_min(len(fields), record_no) AS first_fields
  FROM fielded WHERE record_no >= 1 GROUP BY 1
), per_file AS (
  SELECT t.file_name, t.entity, t.batch_date, t.has_header, h.names, s.n_records,
         CASE WHEN t.has_header THEN len(h.names) WHEN t.entity = 'stores' THEN 3
              WHEN s.first_fields = 7 THEN 7 ELSE 6 END AS width,
         b.balanced
  FROM routed t LEFT JOIN heads h USING (file_name) LEFT JOIN stats s USING (file_name) LEFT JOIN balance b USING (file_name)
), outcome AS (
  SELECT p.*, coalesce(s.max_fields, 0) > p.width OR NOT coalesce(p.balanced, true) AS failed
  FROM per_file p LEFT JOIN stats s USING (file_name)
), outcomes AS (
  SELECT file_name, entity, CASE WHEN failed THEN 'failed' ELSE 'loaded' END AS status,
         CASE WHEN NOT failed THEN CAST(coalesce(n_records, 0) AS BIGINT) END AS rows_loaded,
         has_header, width, names
  FROM outcome
  UNION ALL
  SELECT file_name, NULL, 'skipped', NULL, has_header, NULL, NULL FROM files WHERE candidate AND entity IS NULL
), parsed AS (
  SELECT r.file_name, p.entity, CAST(r.record_no AS BIGINT) AS record_no,
         {', '.join(_bind(c) for c in ['store_group', 'store_token', 'store_name', 'transaction_id', 'receipt_token', 'transaction_time', 'amount', 'user_role'])}
  FROM fielded r JOIN outcome p USING (file_name)
  WHERE r.record_no >= 1 AND NOT p.failed
)"""

PARSE_INBOX_RECORDS_SQL = f"""
WITH {PARSED_INBOX} SELECT * FROM parsed
"""

LOAD_INBOX_SQL = f"""
WITH {PARSED_INBOX} SELECT file_name, entity, status, rows_loaded FROM outcomes
"""

INGEST_OUTCOMES_SQL = f"""
WITH {PARSED_INBOX}
SELECT count(*) AS files_found, count_if(status = 'loaded') AS files_loaded, count_if(status = 'failed') AS files_failed,
       count_if(status = 'skipped') AS files_skipped, CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS records_loaded
FROM outcomes
"""

ARCHIVE_LOADED_FILES_SQL = f"""
WITH {PARSED_INBOX}
SELECT file_name, size_bytes FROM inbox_files
WHERE file_name NOT IN (SELECT file_name FROM outcomes WHERE status = 'loaded')
"""

SEVEN_COLUMN_LAYOUT_SQL = f"""
WITH {PARSED_INBOX}
SELECT p.file_name, p.record_no, p.store_token, p.transaction_id, p.receipt_token, p.transaction_time, p.amount, p.user_role
FROM parsed p JOIN outcomes o USING (file_name)
WHERE o.status = 'loaded' AND o.entity = 'sales'
  AND CASE WHEN o.has_header THEN coalesce(list_contains(o.names, 'source_id'), false) ELSE o.width = 7 END
"""

_FIRST_LINE_FIELDS = _UNQUOTE.replace("',' || record", "',' || regexp_replace(l.line, '\\r$', '')")

NORMALIZE_COLUMNS_SQL = f"""
WITH {PARSED_INBOX},
h AS (SELECT r.file_name, r.entity, {_FIRST_LINE_FIELDS} AS raw_names
      FROM routed r JOIN inbox_lines l ON l.file_name = r.file_name AND l.line_no = 1
      WHERE r.has_header),
e AS (SELECT file_name, entity, unnest(raw_names) AS raw_name, unnest(generate_series(1, len(raw_names))) AS position
      FROM h)
SELECT file_name, CAST(position AS INT) AS position,
       lower(regexp_replace(coalesce(raw_name, ''), '^ +| +$|\\r', '', 'g')) AS column_name,
       CASE WHEN entity = 'sales' AND lower(regexp_replace(coalesce(raw_name, ''), '^ +| +$|\\r', '', 'g'))
                  IN ('store_token', 'transaction_id', 'receipt_token', 'transaction_time', 'amount', 'user_role')
              THEN lower(regexp_replace(coalesce(raw_name, ''), '^ +| +$|\\r', '', 'g'))
            WHEN entity = 'stores' AND lower(regexp_replace(coalesce(raw_name, ''), '^ +| +$|\\r', '', 'g'))
                  IN ('store_group', 'store_token', 'store_name')
              THEN lower(regexp_replace(coalesce(raw_name, ''), '^ +| +$|\\r', '', 'g')) END AS bound_to
FROM e
"""

_DEFAULT_LOAD_TIME = """(SELECT max(m) + INTERVAL 1 HOUR FROM (
    SELECT max(modified_at) AS m FROM inbox_files UNION ALL SELECT max(_loaded_at) FROM landed_sales
    UNION ALL SELECT max(_loaded_at) FROM landed_stores))"""

ADD_LINEAGE_SQL = f"""
WITH {PARSED_INBOX}
SELECT file_name AS _source_file, record_no AS _source_row, entity,
       nullif(regexp_extract(file_name, '[0-9]{{8}}'), '') AS _batch_date, {_DEFAULT_LOAD_TIME} AS _loaded_at
FROM parsed
"""

UNION_BATCHES_SQL = f"""
WITH {PARSED_INBOX}
SELECT store_token, transaction_id, receipt_token, transaction_time, amount, user_role,
       _batch_date, _loaded_at, _source_file, _source_row FROM landed_sales
UNION ALL
SELECT store_token, transaction_id, receipt_token, transaction_time, amount, user_role,
       nullif(regexp_extract(file_name, '[0-9]{{8}}'), ''), {_DEFAULT_LOAD_TIME}, file_name, record_no
FROM parsed WHERE entity = 'sales'
"""

INBOX_BACKLOG_SQL = f"""
WITH {PARSED_INBOX}
SELECT f.file_name, f.size_bytes, f.modified_at, o.entity, coalesce(o.status, 'ignored') AS status, o.rows_loaded,
       (epoch_us((SELECT max(modified_at) FROM inbox_files)) - epoch_us(f.modified_at)) / 3600000000.0 AS age_hours
FROM inbox_files f LEFT JOIN outcomes o USING (file_name)
"""

# A record whose quote never closes is split as if it closed at the file's end.
SALVAGE_FAILED_FILES_SQL = f"""
WITH {PARSED_INBOX},
last_records AS (SELECT file_name, max(rec) AS last_rec FROM records GROUP BY 1),
sized AS (
  SELECT f.file_name, o.entity, f.record_no, o.width, NOT o.balanced AND f.rec = l.last_rec AS unclosed,
         len(CASE WHEN NOT o.balanced AND f.rec = l.last_rec
                  THEN regexp_extract_all(',' || r.record || '"', ',("(?:[^"]|"")*"|[^,]*)', 1) ELSE f.fields END) AS n
  FROM fielded f JOIN outcome o USING (file_name) JOIN last_records l USING (file_name)
  JOIN records r ON r.file_name = f.file_name AND r.rec = f.rec
  WHERE o.failed AND f.record_no >= 1)
SELECT file_name, entity, CAST(record_no AS BIGINT) AS record_no, CAST(n AS INT) AS field_count,
       CASE WHEN unclosed OR n > width THEN 'quarantined' ELSE 'loaded' END AS outcome
FROM sized
"""
