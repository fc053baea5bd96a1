"""DuckDB statements that state the final result of each streaming job over
all delivered rows, for checking the jobs against."""

from crimescope.queries_sql import CRIMES_CTE, VALIDATE_STREET_FEED, STREET_DISTRICT, month_index_sql, valid_month_sql

RUNNING_COUNTS = f"""
SELECT {STREET_DISTRICT} AS districtName, crime_type AS crimeType, count(*) AS count FROM street_reports GROUP BY ALL
"""

MONTHLY_WINDOW_COUNTS = f"""
WITH r AS (SELECT {STREET_DISTRICT} AS districtName, month, crime_type AS crimeType, published_at, {month_index_sql('month')} AS m
           FROM street_reports WHERE {valid_month_sql('month')}),
g AS (SELECT published_at, max(m) AS mx FROM r GROUP BY published_at),
w AS (SELECT published_at,
             max(mx) OVER (ORDER BY published_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM g)
SELECT districtName, month, crimeType, count(*) AS count
FROM r JOIN w USING (published_at) WHERE wm IS NULL OR m >= wm GROUP BY ALL
"""

OUTCOME_STATUS = f"""
WITH c AS (SELECT crime_id, {STREET_DISTRICT} AS districtName, month, outcome_type FROM outcome_reports
           WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL AND {valid_month_sql('month')}),
l AS (SELECT crime_id, districtName, max(month) AS latestMonth FROM c GROUP BY ALL)
SELECT l.crime_id AS crimeId, l.districtName, l.latestMonth, max(c.outcome_type) AS latestOutcome
FROM l JOIN c ON c.crime_id = l.crime_id AND c.districtName = l.districtName AND c.month = l.latestMonth
GROUP BY ALL
"""

DEDUP_STREET_ROWS = "SELECT DISTINCT * FROM street_reports"

DAILY_ARRIVALS = """
WITH a AS (SELECT published_at, source_file, 'street' AS feed FROM street_reports
           UNION ALL SELECT published_at, source_file, 'outcomes' FROM outcome_reports)
SELECT DATE '1970-01-01' + CAST(floor(epoch(published_at) / 86400) AS INTEGER) AS day, feed,
       count(DISTINCT source_file) AS files, count(*) AS rows
FROM a GROUP BY ALL
"""

LATE_FILE_ALERTS = """
WITH d AS (SELECT file_path AS filePath, feed, period, published_at AS publishedAt,
                  CAST(floor((epoch(published_at) - epoch(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH)) / 86400) AS INTEGER) AS daysLate
           FROM feed_files)
SELECT * FROM d WHERE daysLate > 60
"""

VALIDATE_STREET_STREAM = VALIDATE_STREET_FEED

INGEST_CRIMES_STREAM = CRIMES_CTE + "SELECT * FROM crimes"

BOUNDED_OUTCOME_JOIN = f"""
WITH street AS (SELECT *, {STREET_DISTRICT} AS districtName FROM street_reports),
outcomes AS (SELECT *, {STREET_DISTRICT} AS districtName FROM outcome_reports)
SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
       coalesce(o.outcome_type, s.last_outcome_category) AS lastOutcome
FROM street s LEFT JOIN outcomes o
  ON s.crime_id = o.crime_id AND s.districtName = o.districtName
 AND abs(epoch(o.published_at) - epoch(s.published_at)) <= 400 * 86400
"""
