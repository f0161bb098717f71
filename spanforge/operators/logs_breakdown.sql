-- Log counts per service (empty names kept), ranked by count then name.
SELECT ServiceName AS Value, count(*) AS Count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ServiceName ASC) AS INTEGER) AS Rank
FROM logs
GROUP BY ServiceName
