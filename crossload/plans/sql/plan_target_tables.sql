-- Per table copy with a valid mode and detect_schema: create, replace or append to the target, or stop.
WITH o AS (
  SELECT e.entry_id,
    CASE WHEN list_contains(e.given_keys, 'writeDisposition') THEN e.write_disposition
         WHEN list_contains(d.given_keys, 'writeDisposition') THEN d.write_disposition ELSE 'truncate' END AS mode,
    CASE WHEN list_contains(e.given_keys, 'detectSchema') THEN e.detect_schema
         WHEN list_contains(d.given_keys, 'detectSchema') THEN d.detect_schema ELSE 'true' END AS detect
  FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)),
e AS (
  SELECT run_id, entry_id, seq_no, source, target,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, 1, position(':' IN source) - 1) END AS sp,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END AS srest,
         CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END AS trest
  FROM copy_entries WHERE source IS NOT NULL AND target IS NOT NULL),
x AS (
  SELECT entry_id, source AS source_table, target AS target_table FROM e WHERE position('.' IN srest) > 0
  UNION ALL
  SELECT e.entry_id, e.source || '.' || c.table_name, e.target || '.' || c.table_name
  FROM e
  JOIN (SELECT DISTINCT project, dataset FROM datasets) d ON d.project = e.sp AND d.dataset = e.srest
  JOIN catalog_tables c ON c.project = e.sp AND c.dataset = e.srest AND c.table_type IN ('TABLE', 'SNAPSHOT', 'EXTERNAL')
  WHERE position('.' IN e.srest) = 0 AND position('.' IN e.trest) = 0),
y AS (
  SELECT x.*, o.mode, lower(o.detect) = 'true' AS detect,
         CASE WHEN position(':' IN target_table) > 0 THEN substr(target_table, 1, position(':' IN target_table) - 1) END AS tp,
         CASE WHEN position(':' IN target_table) > 0 THEN substr(target_table, position(':' IN target_table) + 1) ELSE target_table END AS trest
  FROM x JOIN o USING (entry_id)
  WHERE o.mode IN ('truncate', 'append') AND lower(o.detect) IN ('true', 'false')),
z AS (
  SELECT y.*, split_part(trest, '.', 1) AS td,
         CASE WHEN position('.' IN trest) > 0 THEN substr(trest, position('.' IN trest) + 1) END AS tt
  FROM y),
obj AS (SELECT DISTINCT project, dataset, table_name FROM catalog_tables)
SELECT z.entry_id, z.source_table, z.target_table, z.mode, z.detect AS detect_schema,
  CASE WHEN z.detect AND obj.table_name IS NULL THEN 'create'
       WHEN z.detect AND z.mode = 'truncate' THEN 'replace_rows_and_schema'
       WHEN obj.table_name IS NOT NULL AND z.mode = 'append' THEN 'append_keep_schema'
       WHEN obj.table_name IS NOT NULL THEN 'replace_rows_keep_schema'
       ELSE 'error_missing_table' END AS action
FROM z LEFT JOIN obj ON obj.project = z.tp AND obj.dataset = z.td AND obj.table_name = z.tt
