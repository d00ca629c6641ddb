-- Per run and target dataset: use it, create it in its single given location, or stop with the reason.
WITH o AS (
  SELECT e.run_id, e.entry_id, e.target,
    CASE WHEN list_contains(e.given_keys, 'targetDatasetLocation') THEN e.target_dataset_location
         WHEN list_contains(d.given_keys, 'targetDatasetLocation') THEN d.target_dataset_location ELSE NULL END AS tdl
  FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)
  WHERE e.target IS NOT NULL),
t AS (
  SELECT run_id, lower(trim(tdl)) AS loc,
         CASE WHEN position(':' IN target) > 0 THEN substr(target, 1, position(':' IN target) - 1) END AS tp,
         split_part(CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END, '.', 1) AS td
  FROM o),
p AS (SELECT run_id, concat_ws(':', tp, td) AS target_dataset, tp, td,
             count(DISTINCT loc) AS n_locs, min(loc) AS one_loc
      FROM t GROUP BY run_id, tp, td),
ds AS (SELECT project, dataset, min(location) AS location FROM datasets GROUP BY project, dataset),
k AS (SELECT DISTINCT lower(trim(location)) AS loc FROM location_roots)
SELECT p.run_id, p.target_dataset,
  CASE WHEN ds.project IS NOT NULL AND n_locs = 0 THEN 'use'
       WHEN ds.project IS NOT NULL THEN 'error_exists'
       WHEN n_locs = 0 THEN 'error_missing'
       WHEN n_locs > 1 THEN 'error_two_locations'
       WHEN k.loc IS NULL THEN 'error_unknown_location'
       ELSE 'create' END AS action,
  CASE WHEN ds.project IS NOT NULL THEN lower(trim(ds.location)) WHEN n_locs = 1 THEN one_loc END AS location
FROM p LEFT JOIN ds ON ds.project = p.tp AND ds.dataset = p.td
LEFT JOIN k ON k.loc = p.one_loc
