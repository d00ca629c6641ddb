-- For each dataset-to-dataset entry with an existing source: the fate of every table name in source or target.
WITH o AS (
  SELECT e.entry_id,
    CASE WHEN list_contains(e.given_keys, 'writeDisposition') THEN e.write_disposition
         WHEN list_contains(d.given_keys, 'writeDisposition') THEN d.write_disposition ELSE 'truncate' END AS mode
  FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)),
e AS (
  SELECT run_id, entry_id,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, 1, position(':' IN source) - 1) END AS sp,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END AS sd,
         CASE WHEN position(':' IN target) > 0 THEN substr(target, 1, position(':' IN target) - 1) END AS tp,
         CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END AS td
  FROM copy_entries WHERE source IS NOT NULL AND target IS NOT NULL),
f AS (
  SELECT e.*, o.mode FROM e JOIN o USING (entry_id)
  JOIN (SELECT DISTINCT project, dataset FROM datasets) d ON d.project = e.sp AND d.dataset = e.sd
  WHERE position('.' IN e.sd) = 0 AND position('.' IN e.td) = 0),
s AS (SELECT f.run_id, f.entry_id, f.mode, c.table_name, c.table_type
      FROM f JOIN catalog_tables c ON c.project = f.sp AND c.dataset = f.sd),
t AS (SELECT DISTINCT f.run_id, f.entry_id, c.table_name
      FROM f JOIN catalog_tables c ON c.project = f.tp AND c.dataset = f.td)
SELECT coalesce(s.run_id, t.run_id) AS run_id, coalesce(s.entry_id, t.entry_id) AS entry_id,
       coalesce(s.table_name, t.table_name) AS table_name,
  CASE WHEN s.table_name IS NULL THEN 'untouched'
       WHEN s.table_type IN ('VIEW', 'MATERIALIZED_VIEW') THEN 'skipped_view'
       WHEN s.mode IS NULL OR s.mode NOT IN ('truncate', 'append') THEN 'invalid_mode'
       WHEN t.table_name IS NULL THEN 'new'
       WHEN s.mode = 'truncate' THEN 'replaced'
       ELSE 'appended' END AS status
FROM s FULL JOIN t ON s.entry_id = t.entry_id AND s.table_name = t.table_name
