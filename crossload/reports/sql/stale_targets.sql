-- Table targets whose source was modified after the target's latest DONE copy.
WITH ev AS (
  SELECT DISTINCT * FROM copy_events
  WHERE state = 'DONE' AND target IS NOT NULL
    AND position('.' IN CASE WHEN position(':' IN target) > 0 THEN substr(target, position(':' IN target) + 1) ELSE target END) > 0),
l AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY event_time DESC, event_id DESC) AS rn FROM ev),
s AS (SELECT target, source, event_time,
             CASE WHEN position(':' IN source) > 0 THEN substr(source, 1, position(':' IN source) - 1) END AS p,
             CASE WHEN position(':' IN source) > 0 THEN substr(source, position(':' IN source) + 1) ELSE source END AS rest
      FROM l WHERE rn = 1),
t AS (SELECT target, source, event_time, p, split_part(rest, '.', 1) AS d,
             CASE WHEN position('.' IN rest) > 0 THEN substr(rest, position('.' IN rest) + 1) END AS tb
      FROM s)
SELECT t.target, t.source, t.event_time AS last_copied_at, max(c.modified_at) AS source_modified_at
FROM t JOIN catalog_tables c ON c.project = t.p AND c.dataset = t.d AND c.table_name = t.tb
GROUP BY t.target, t.source, t.event_time
HAVING max(c.modified_at) > t.event_time
