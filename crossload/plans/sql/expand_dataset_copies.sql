-- Table entries as they are; dataset entries as one copy per table, snapshot or external table of the source dataset.
WITH e AS (
  SELECT run_id, entry_id, seq_no, source, target,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, 1, position(':' IN source) - 1) END AS sp,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END AS srest,
         CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END AS trest
  FROM copy_entries WHERE source IS NOT NULL AND target IS NOT NULL)
SELECT run_id, entry_id, seq_no, source AS source_table, target AS target_table, false AS from_dataset
FROM e WHERE position('.' IN srest) > 0
UNION ALL
SELECT e.run_id, e.entry_id, e.seq_no, e.source || '.' || c.table_name, e.target || '.' || c.table_name, true
FROM e
JOIN (SELECT DISTINCT project, dataset FROM datasets) d ON d.project = e.sp AND d.dataset = e.srest
JOIN catalog_tables c ON c.project = e.sp AND c.dataset = e.srest AND c.table_type IN ('TABLE', 'SNAPSHOT', 'EXTERNAL')
WHERE position('.' IN e.srest) = 0 AND position('.' IN e.trest) = 0
