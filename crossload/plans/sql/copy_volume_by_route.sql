-- Copies, rows and bytes all expanded copies would move, per (source location, target location).
WITH o AS (
  SELECT e.entry_id,
    CASE WHEN list_contains(e.given_keys, 'targetDatasetLocation') THEN e.target_dataset_location
         WHEN list_contains(d.given_keys, 'targetDatasetLocation') THEN d.target_dataset_location ELSE NULL END AS tdl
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
p AS (
  SELECT x.*, o.tdl,
    CASE WHEN position(':' IN source_table) > 0 THEN substr(source_table, 1, position(':' IN source_table) - 1) END AS sp,
    CASE WHEN position(':' IN source_table) > 0 THEN substr(source_table, position(':' IN source_table) + 1) ELSE source_table END AS srest,
    CASE WHEN position(':' IN target_table) > 0 THEN substr(target_table, 1, position(':' IN target_table) - 1) END AS tp,
    CASE WHEN position(':' IN target_table) > 0 THEN substr(target_table, position(':' IN target_table) + 1) ELSE target_table END AS trest
  FROM x JOIN o USING (entry_id)),
q AS (
  SELECT p.*, split_part(srest, '.', 1) AS sd,
         CASE WHEN position('.' IN srest) > 0 THEN substr(srest, position('.' IN srest) + 1) END AS st,
         split_part(trest, '.', 1) AS td
  FROM p),
ds AS (SELECT project, dataset, min(lower(trim(location))) AS loc FROM datasets GROUP BY project, dataset),
sz AS (SELECT project, dataset, table_name, min(num_rows) AS num_rows, min(num_bytes) AS num_bytes
       FROM catalog_tables GROUP BY project, dataset, table_name),
r AS (
  SELECT sds.loc AS source_location, CASE WHEN tds.dataset IS NOT NULL THEN tds.loc ELSE lower(trim(q.tdl)) END AS target_location, sz.num_rows, sz.num_bytes
  FROM q
  LEFT JOIN ds sds ON sds.project = q.sp AND sds.dataset = q.sd
  LEFT JOIN ds tds ON tds.project = q.tp AND tds.dataset = q.td
  LEFT JOIN sz ON sz.project = q.sp AND sz.dataset = q.sd AND sz.table_name = q.st)
SELECT source_location, target_location, count(*) AS n_copies,
       count(*) FILTER (WHERE num_bytes IS NULL) AS n_unknown_size,
       coalesce(sum(num_rows) FILTER (WHERE num_bytes IS NOT NULL), 0) AS total_rows,
       coalesce(sum(num_bytes), 0) AS total_bytes
FROM r GROUP BY source_location, target_location
