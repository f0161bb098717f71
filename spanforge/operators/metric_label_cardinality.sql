-- Distinct values, points and series per metric label over both point tables.
WITH points AS (
    SELECT OrgId, MetricName, Attributes FROM metric_points
    UNION ALL
    SELECT OrgId, MetricName, Attributes FROM histogram_points
), series AS (
    SELECT OrgId, MetricName, count(DISTINCT Attributes) AS SeriesCount
    FROM points
    GROUP BY OrgId, MetricName
), labels AS (
    SELECT OrgId, MetricName, unnest(map_entries(Attributes)) AS e
    FROM points
)
SELECT l.OrgId, l.MetricName, l.e.key AS LabelKey,
       count(DISTINCT l.e.value) AS DistinctValues,
       count(*) AS Points,
       any_value(s.SeriesCount) AS SeriesCount
FROM labels l
JOIN series s ON l.OrgId IS NOT DISTINCT FROM s.OrgId AND l.MetricName IS NOT DISTINCT FROM s.MetricName
GROUP BY l.OrgId, l.MetricName, l.e.key
