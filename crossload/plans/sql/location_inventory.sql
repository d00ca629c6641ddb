-- Datasets, tables, views, rows and bytes per normalised location.
WITH per AS (
  SELECT dataset_id,
         count(*) FILTER (WHERE table_type IN ('TABLE', 'SNAPSHOT', 'EXTERNAL')) AS nt,
         count(*) FILTER (WHERE table_type IN ('VIEW', 'MATERIALIZED_VIEW')) AS nv,
         sum(num_rows) AS r, sum(num_bytes) AS b
  FROM catalog_tables GROUP BY dataset_id),
d AS (SELECT dataset_id, lower(trim(location)) AS location FROM datasets),
k AS (SELECT DISTINCT lower(trim(location)) AS location FROM location_roots)
SELECT d.location, bool_or(k.location IS NOT NULL) AS known, count(DISTINCT d.dataset_id) AS n_datasets,
       coalesce(sum(per.nt), 0) AS n_tables, coalesce(sum(per.nv), 0) AS n_views,
       coalesce(sum(per.r), 0) AS total_rows, coalesce(sum(per.b), 0) AS total_bytes
FROM d LEFT JOIN per USING (dataset_id) LEFT JOIN k ON k.location = d.location
GROUP BY d.location
