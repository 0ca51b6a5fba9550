-- Calendar values that differ from the definition, and dates listed twice.
WITH x AS (
  SELECT datekey, date, 'datekey' AS "column", CAST(datekey AS VARCHAR) AS given, strftime(date, '%Y%m%d') AS expected FROM calendar_days
  UNION ALL SELECT datekey, date, 'year', CAST(year AS VARCHAR), CAST(year(date) AS VARCHAR) FROM calendar_days
  UNION ALL SELECT datekey, date, 'monthNo', CAST(monthNo AS VARCHAR), CAST(month(date) AS VARCHAR) FROM calendar_days
  UNION ALL SELECT datekey, date, 'monthName', monthName, strftime(date, '%B') FROM calendar_days
  UNION ALL SELECT datekey, date, 'YYYY_MM', YYYY_MM, strftime(date, '%Y-%m') FROM calendar_days
  UNION ALL SELECT datekey, date, 'week', CAST(week AS VARCHAR), CAST(weekofyear(date) AS VARCHAR) FROM calendar_days
  UNION ALL SELECT datekey, date, 'yearWeek', yearWeek, strftime(date, '%G-%V') FROM calendar_days)
SELECT * FROM x WHERE given IS NULL OR given IS DISTINCT FROM expected
UNION ALL
SELECT MIN(datekey), date, 'date', CAST(date AS VARCHAR), NULL FROM calendar_days WHERE date IS NOT NULL
GROUP BY date HAVING COUNT(*) > 1
