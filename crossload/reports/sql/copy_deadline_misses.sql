-- Copies by route and hour of submission, and those whose first DONE event came over 60 minutes after submission.
WITH f AS (
  SELECT entry_id, event_time, bytes_written FROM copy_events WHERE state = 'DONE'
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY event_time, event_id) = 1),
e AS (
  SELECT e.run_id, d.submitted_at, f.event_time > d.submitted_at + INTERVAL 60 MINUTE AS late, f.bytes_written,
    CASE WHEN list_contains(e.given_keys, 'targetDatasetLocation') THEN e.target_dataset_location
         WHEN list_contains(d.given_keys, 'targetDatasetLocation') THEN d.target_dataset_location END AS asked,
    CASE WHEN position(':' IN source) > 0 THEN split_part(source, ':', 1) END AS sp,
    split_part(CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END, '.', 1) AS sd,
    CASE WHEN position(':' IN target) > 0 THEN split_part(target, ':', 1) END AS tp,
    split_part(CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END, '.', 1) AS td
  FROM copy_entries e JOIN copy_defaults d USING (run_id) JOIN f USING (entry_id)),
ds AS (SELECT project, dataset, min(lower(trim(location))) AS loc FROM datasets GROUP BY project, dataset)
SELECT s.loc AS source_location,
  CASE WHEN t.dataset IS NOT NULL THEN t.loc ELSE lower(trim(asked)) END AS target_location,
  CAST(extract(hour FROM submitted_at) AS INTEGER) AS hour,
  count(DISTINCT run_id) AS n_runs, count(DISTINCT run_id) FILTER (WHERE late) AS n_late_runs,
  count(*) AS n_copies, count(*) FILTER (WHERE late) AS n_late_copies,
  CAST(coalesce(sum(bytes_written) FILTER (WHERE late), 0) AS BIGINT) AS late_bytes
FROM e LEFT JOIN ds s ON s.project = sp AND s.dataset = sd LEFT JOIN ds t ON t.project = tp AND t.dataset = td
GROUP BY ALL
