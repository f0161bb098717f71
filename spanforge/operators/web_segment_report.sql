-- Desktop sessions that saw the checkout, and their views of it, per tenant and day.
WITH newest AS (
    SELECT * FROM session_rows QUALIFY row_number() OVER (PARTITION BY OrgId, SessionId ORDER BY Version DESC) = 1
),
desktop AS (SELECT * FROM newest WHERE DeviceType = 'desktop'),
views AS (
    SELECT OrgId, SessionId, Timestamp FROM (SELECT DISTINCT * FROM session_events WHERE Type = 'navigation')
    WHERE regexp_full_match(Url, '(?i)https?://[^/?#]*/checkout/?([?#].*)?')
),
sessions AS (
    SELECT OrgId, CAST(StartTime AS DATE) AS Day, count(*) AS Sessions, count(DISTINCT nullif(VisitorId, '')) AS Visitors,
           count(*) FILTER (VisitorIsNew = 1) AS NewSessions, count(*) FILTER (VisitorId <> '') AS Identified,
           count(*) FILTER (VisitorId <> '' AND PageViews <= 1) AS Bounced
    FROM desktop SEMI JOIN views USING (OrgId, SessionId) GROUP BY ALL
),
viewed AS (
    SELECT OrgId, CAST(Timestamp AS DATE) AS Day, count(*) AS PageViews FROM views SEMI JOIN desktop USING (OrgId, SessionId) GROUP BY ALL
)
SELECT OrgId, Day, coalesce(Sessions, 0) AS Sessions, coalesce(Visitors, 0) AS Visitors, coalesce(NewSessions, 0) AS NewSessions,
       coalesce(Identified, 0) AS Identified, coalesce(Bounced, 0) AS Bounced, coalesce(PageViews, 0) AS PageViews
FROM sessions FULL JOIN viewed USING (OrgId, Day)
