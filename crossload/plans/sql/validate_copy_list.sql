-- Every reason to reject each copy list entry, checked against the catalog before any write.
WITH o AS (
  SELECT e.run_id, e.entry_id, e.source, e.target,
    CASE WHEN list_contains(e.given_keys, 'writeDisposition') THEN e.write_disposition
         WHEN list_contains(d.given_keys, 'writeDisposition') THEN d.write_disposition ELSE 'truncate' END AS mode,
    CASE WHEN list_contains(e.given_keys, 'detectSchema') THEN e.detect_schema
         WHEN list_contains(d.given_keys, 'detectSchema') THEN d.detect_schema ELSE 'true' END AS detect,
    CASE WHEN list_contains(e.given_keys, 'targetDatasetLocation') THEN e.target_dataset_location
         WHEN list_contains(d.given_keys, 'targetDatasetLocation') THEN d.target_dataset_location ELSE NULL END AS tdl
  FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)),
p AS (
  SELECT o.*, lower(trim(tdl)) AS loc,
    CASE WHEN position(':' IN source) > 0 THEN substr(source, 1, position(':' IN source) - 1) END AS sp,
    CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END AS srest,
    CASE WHEN position(':' IN target) > 0 THEN substr(target, 1, position(':' IN target) - 1) END AS tp,
    CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END AS trest
  FROM o),
q AS (
  SELECT p.*,
    split_part(srest, '.', 1) AS sd,
    CASE WHEN position('.' IN srest) > 0 THEN substr(srest, position('.' IN srest) + 1) END AS st,
    position('.' IN srest) > 0 AS s_is_table,
    split_part(trest, '.', 1) AS td,
    CASE WHEN position('.' IN trest) > 0 THEN substr(trest, position('.' IN trest) + 1) END AS tt,
    position('.' IN trest) > 0 AS t_is_table,
    source IS NOT NULL AND trim(source) <> '' AS has_src,
    target IS NOT NULL AND trim(target) <> '' AS has_tgt
  FROM p),
ds AS (SELECT DISTINCT project, dataset FROM datasets),
obj AS (SELECT DISTINCT project, dataset, table_name FROM catalog_tables),
k AS (SELECT DISTINCT lower(trim(location)) AS loc FROM location_roots),
dsmiss AS (
  SELECT q.entry_id, bool_or(t.table_name IS NULL) AS missing
  FROM q
  JOIN catalog_tables c ON c.project = q.sp AND c.dataset = q.sd AND c.table_type IN ('TABLE', 'SNAPSHOT', 'EXTERNAL')
  LEFT JOIN obj t ON t.project = q.tp AND t.dataset = q.td AND t.table_name = c.table_name
  WHERE NOT q.s_is_table AND NOT q.t_is_table AND lower(q.detect) = 'false' AND q.has_src AND q.has_tgt
  GROUP BY q.entry_id),
two AS (
  SELECT q.run_id, concat_ws(':', q.tp, q.td) AS tds
  FROM q LEFT JOIN ds ON ds.project = q.tp AND ds.dataset = q.td
  WHERE q.target IS NOT NULL AND ds.project IS NULL
  GROUP BY q.run_id, concat_ws(':', q.tp, q.td)
  HAVING count(DISTINCT q.loc) > 1),
f AS (
  SELECT q.*,
    sds.project IS NOT NULL AS s_ds, so.table_name IS NOT NULL AS s_obj,
    tds.project IS NOT NULL AS t_ds, tob.table_name IS NOT NULL AS t_obj,
    k.loc IS NOT NULL AS loc_known, coalesce(dsmiss.missing, false) AS ds_missing,
    two.run_id IS NOT NULL AS two_locs
  FROM q
  LEFT JOIN ds sds ON sds.project = q.sp AND sds.dataset = q.sd
  LEFT JOIN obj so ON so.project = q.sp AND so.dataset = q.sd AND so.table_name = q.st
  LEFT JOIN ds tds ON tds.project = q.tp AND tds.dataset = q.td
  LEFT JOIN obj tob ON tob.project = q.tp AND tob.dataset = q.td AND tob.table_name = q.tt
  LEFT JOIN k ON k.loc = q.loc
  LEFT JOIN dsmiss ON dsmiss.entry_id = q.entry_id
  LEFT JOIN two ON two.run_id = q.run_id AND two.tds = concat_ws(':', q.tp, q.td)),
r AS (
  SELECT run_id, entry_id, list_filter([
    CASE WHEN NOT has_src THEN 'missing_source' END,
    CASE WHEN NOT has_tgt THEN 'missing_target' END,
    CASE WHEN mode IS NULL OR mode NOT IN ('truncate', 'append') THEN 'bad_mode' END,
    CASE WHEN detect IS NULL OR lower(detect) NOT IN ('true', 'false') THEN 'bad_detect_schema' END,
    CASE WHEN tdl IS NOT NULL AND NOT loc_known THEN 'unknown_location' END,
    CASE WHEN has_src AND has_tgt AND source = target THEN 'same_source_target' END,
    CASE WHEN has_src AND has_tgt AND s_is_table <> t_is_table THEN 'kind_mismatch' END,
    CASE WHEN has_src AND NOT (CASE WHEN s_is_table THEN s_obj ELSE s_ds END) THEN 'source_not_found' END,
    CASE WHEN has_tgt AND NOT t_ds AND tdl IS NULL THEN 'target_dataset_missing' END,
    CASE WHEN has_tgt AND t_ds AND tdl IS NOT NULL THEN 'target_dataset_exists' END,
    CASE WHEN has_src AND has_tgt AND lower(detect) = 'false'
              AND (CASE WHEN t_is_table THEN NOT t_obj ELSE ds_missing END) THEN 'target_table_missing' END,
    CASE WHEN has_tgt AND two_locs THEN 'two_locations' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM f)
SELECT run_id, entry_id, len(reasons) = 0 AS valid, list_sort(reasons) AS reasons FROM r
