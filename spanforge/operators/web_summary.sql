-- Web analytics totals per site host over the newest session versions.
WITH s AS (
  SELECT OrgId, SessionId, arg_max(Host, Version) AS Host, arg_max(VisitorId, Version) AS VisitorId,
         arg_max(VisitorIsNew, Version) AS VisitorIsNew, arg_max(PageViews, Version) AS PageViews,
         arg_max(UserId, Version) AS UserId, arg_max(DurationMs, Version) AS DurationMs
  FROM session_rows GROUP BY OrgId, SessionId
)
SELECT OrgId, Host, count(*) AS Sessions, count(DISTINCT VisitorId) AS Visitors,
       count(DISTINCT VisitorId) FILTER (WHERE VisitorIsNew = 1) AS NewVisitors,
       count(*) FILTER (WHERE PageViews <= 1) AS Bounced, Bounced / Sessions AS BounceRate,
       count(*) FILTER (WHERE UserId <> '') AS Identified, avg(DurationMs) AS MeanDurationMs
FROM s
GROUP BY ALL
