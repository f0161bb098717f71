-- Newest version row of every browser session.
SELECT OrgId, SessionId, max(Version) AS Version,
       arg_max(StartTime AT TIME ZONE 'UTC', Version) AS StartTime, arg_max(EndTime AT TIME ZONE 'UTC', Version) AS EndTime,
       arg_max(DurationMs, Version) AS DurationMs, arg_max(Status, Version) AS Status, arg_max(VisitorId, Version) AS VisitorId,
       arg_max(ServiceName, Version) AS ServiceName, arg_max(EntryPath, Version) AS EntryPath, arg_max(ExitPath, Version) AS ExitPath,
       arg_max(PageViews, Version) AS PageViews, arg_max(ErrorCount, Version) AS ErrorCount, arg_max(Country, Version) AS Country,
       arg_max(BrowserName, Version) AS BrowserName, arg_max(DeviceType, Version) AS DeviceType,
       arg_max(DurationMs, Version) IS NOT NULL AS Closed
FROM session_rows
GROUP BY ALL
