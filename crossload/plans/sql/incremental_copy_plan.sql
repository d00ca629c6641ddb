-- Per truncate copy between partitioned tables: partitions that differ by checksum, and those only the target has.
WITH o AS (
  SELECT e.entry_id,
    CASE WHEN list_contains(e.given_keys, 'writeDisposition') THEN e.write_disposition
         WHEN list_contains(d.given_keys, 'writeDisposition') THEN d.write_disposition ELSE 'truncate' END AS mode
  FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)),
e AS (
  SELECT run_id, entry_id, source, target,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, 1, position(':' IN source) - 1) END AS sp,
         CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END AS srest,
         CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END AS trest
  FROM copy_entries WHERE source IS NOT NULL AND target IS NOT NULL),
x AS (
  SELECT run_id, entry_id, source AS source_table, target AS target_table FROM e WHERE position('.' IN srest) > 0
  UNION
  SELECT e.run_id, e.entry_id, e.source || '.' || c.table_name, e.target || '.' || c.table_name
  FROM e JOIN datasets d ON d.project = e.sp AND d.dataset = e.srest
  JOIN catalog_tables c ON c.project = e.sp AND c.dataset = e.srest AND c.table_type IN ('TABLE', 'SNAPSHOT', 'EXTERNAL')
  WHERE position('.' IN e.srest) = 0 AND position('.' IN e.trest) = 0),
p AS (
  SELECT * FROM table_partitions
  QUALIFY row_number() OVER (PARTITION BY table_ref, partition_spec ORDER BY modified_at DESC, partition_uid DESC) = 1),
c AS (
  SELECT x.* FROM x JOIN o USING (entry_id)
  WHERE mode = 'truncate' AND source_table IN (SELECT table_ref FROM p) AND target_table IN (SELECT table_ref FROM p)),
s AS (
  SELECT c.*, p.partition_spec, p.num_rows, p.num_bytes, coalesce(p.checksum = t.checksum, false) AS same
  FROM c JOIN p ON p.table_ref = c.source_table
  LEFT JOIN p t ON t.table_ref = c.target_table AND t.partition_spec = p.partition_spec),
t AS (
  SELECT c.entry_id, c.source_table, c.target_table, list_sort(list(p.partition_spec)) AS specs
  FROM c JOIN p ON p.table_ref = c.target_table
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.table_ref = c.source_table AND q.partition_spec = p.partition_spec)
  GROUP BY ALL)
SELECT run_id, entry_id, source_table, target_table,
  coalesce(list_sort(list(partition_spec) FILTER (WHERE NOT same)), []) AS copy_partitions,
  coalesce(any_value(t.specs), []) AS drop_partitions,
  CAST(coalesce(sum(num_rows) FILTER (WHERE NOT same), 0) AS BIGINT) AS rows_to_copy,
  CAST(coalesce(sum(num_bytes) FILTER (WHERE NOT same), 0) AS BIGINT) AS bytes_to_copy,
  CAST(coalesce(sum(num_rows) FILTER (WHERE same), 0) AS BIGINT) AS rows_saved,
  CAST(coalesce(sum(num_bytes) FILTER (WHERE same), 0) AS BIGINT) AS bytes_saved
FROM s LEFT JOIN t USING (entry_id, source_table, target_table)
GROUP BY run_id, entry_id, source_table, target_table
