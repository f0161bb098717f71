-- Severity spellings per service with the standard text for the number.
SELECT OrgId, ServiceName, SeverityText, SeverityNumber, count(*) AS Count,
       CASE WHEN SeverityNumber BETWEEN 1 AND 4 THEN 'TRACE' WHEN SeverityNumber BETWEEN 5 AND 8 THEN 'DEBUG'
            WHEN SeverityNumber BETWEEN 9 AND 12 THEN 'INFO' WHEN SeverityNumber BETWEEN 13 AND 16 THEN 'WARN'
            WHEN SeverityNumber BETWEEN 17 AND 20 THEN 'ERROR' WHEN SeverityNumber BETWEEN 21 AND 24 THEN 'FATAL' ELSE '' END AS Expected,
       SeverityText <> Expected AS Mismatch
FROM logs
GROUP BY ALL
