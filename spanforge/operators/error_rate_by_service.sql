-- Share of ERROR and FATAL log rows per service, rounded to six decimals.
SELECT OrgId, ServiceName, count(*) AS Total,
       count(*) FILTER (WHERE SeverityText IN ('ERROR', 'FATAL')) AS Errors,
       round(count(*) FILTER (WHERE SeverityText IN ('ERROR', 'FATAL')) / count(*), 6) AS ErrorRate
FROM logs
GROUP BY ALL
