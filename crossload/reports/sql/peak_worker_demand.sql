-- At every moment at which an attempt starts or a day begins, the workers of all attempts active then; the highest per zone and day.
WITH o AS (
  SELECT e.entry_id,
    CASE WHEN list_contains(e.given_keys, 'maxNumWorkers') THEN e.max_num_workers
         WHEN list_contains(d.given_keys, 'maxNumWorkers') THEN d.max_num_workers ELSE 3 END AS workers,
    CASE WHEN list_contains(e.given_keys, 'zone') THEN e.zone
         WHEN list_contains(d.given_keys, 'zone') THEN d.zone ELSE 'australia-southeast1-a' END AS zone
  FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)),
a AS (
  SELECT entry_id, attempt, min(event_time) FILTER (WHERE state = 'RUNNING') AS began,
         min(event_time) FILTER (WHERE state IN ('DONE', 'FAILED', 'CANCELLED')) AS ended
  FROM copy_events GROUP BY entry_id, attempt),
s AS (
  SELECT zone, coalesce(workers, 0) AS workers, began, ended,
         unnest(generate_series(date_trunc('day', began), ended - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM a JOIN o USING (entry_id) WHERE ended > began),
m AS (SELECT DISTINCT zone, day, greatest(began, day) AS moment FROM s),
l AS (
  SELECT m.zone, m.day, m.moment, sum(s.workers) AS workers
  FROM m JOIN s ON s.zone IS NOT DISTINCT FROM m.zone AND s.day = m.day AND s.began <= m.moment AND s.ended > m.moment
  GROUP BY m.zone, m.day, m.moment)
SELECT zone, CAST(day AS DATE) AS day, CAST(workers AS BIGINT) AS peak_workers, moment AS peak_at
FROM l QUALIFY row_number() OVER (PARTITION BY zone, l.day ORDER BY workers DESC, moment) = 1
