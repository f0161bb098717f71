-- Estimated requests, server errors, cache hits, bytes and visits per edge zone
-- and hour; groups delivered twice count once.
WITH groups AS (SELECT DISTINCT * FROM edge_groups WHERE dataset = 'http'),
counted AS (
    SELECT OrgId, resource AS Zone, date_trunc('hour', bucket) AS Hour, dimensions, bytes, visits,
           CAST(floor(coalesce(events, 0) * CASE WHEN sample_interval > 0 AND isfinite(sample_interval) THEN sample_interval ELSE 1 END + 0.5) AS BIGINT) AS R
    FROM groups
),
total AS (
    SELECT OrgId, Zone, Hour,
           CAST(sum(R) AS BIGINT) AS Requests,
           CAST(coalesce(sum(R) FILTER (regexp_full_match(dimensions['status'], '5[0-9]{2}')), 0) AS BIGINT) AS ServerErrors,
           CAST(coalesce(sum(R) FILTER (dimensions['cache_status'] IN ('hit', 'stale', 'revalidated', 'updating')), 0) AS BIGINT) AS CacheHits,
           CAST(coalesce(sum(bytes), 0) AS BIGINT) AS Bytes,
           CAST(coalesce(sum(visits), 0) AS BIGINT) AS Visits
    FROM counted GROUP BY ALL
)
SELECT OrgId, Zone, Hour, Requests, ServerErrors, CASE WHEN Requests = 0 THEN 0.0 ELSE ServerErrors / Requests END AS ErrorRate,
       CacheHits, CASE WHEN Requests = 0 THEN 0.0 ELSE CacheHits / Requests END AS CacheHitRate, Bytes, Visits
FROM total
