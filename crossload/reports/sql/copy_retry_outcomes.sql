-- Per run: entries done at the first try, retried then done, retried and still failing.
WITH ev AS (SELECT DISTINCT * FROM copy_events),
latest AS (SELECT entry_id, max(attempt) AS attempt FROM ev GROUP BY entry_id),
a AS (SELECT ev.* FROM ev JOIN latest USING (entry_id, attempt)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id
                               ORDER BY (state IN ('DONE', 'FAILED', 'CANCELLED')) DESC, event_time DESC, event_id DESC) AS rn
  FROM a),
s AS (SELECT run_id, entry_id, attempt, state FROM ranked WHERE rn = 1)
SELECT run_id, count(*) AS n_entries,
       count(*) FILTER (WHERE attempt = 1 AND state = 'DONE') AS n_first_try_done,
       count(*) FILTER (WHERE attempt > 1) AS n_retried,
       count(*) FILTER (WHERE attempt > 1 AND state = 'DONE') AS n_retried_then_done,
       count(*) FILTER (WHERE attempt > 1 AND state IN ('FAILED', 'CANCELLED')) AS n_retried_still_failing,
       CAST(max(attempt) AS INTEGER) AS max_attempt
FROM s GROUP BY run_id
