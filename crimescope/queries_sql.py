"""DuckDB statements that state what the named queries in ``queries`` return.

Each constant is a complete statement over the landed tables registered as
views under their own names (``street_reports``, ``outcome_reports``,
``feed_files``, ``forces``, ``lsoa_areas``). They are written for clarity,
not speed, and serve as independent checks of the Spark plans.
"""

from crimescope.functions.district import duckdb_district

STREET_DISTRICT = duckdb_district("source_file")

# Feeds with their districts, and the crimes table as one plain left join:
# null ids never compare equal, so they stay unmatched with their own outcome.
CRIMES_CTE = f"""
WITH street AS (
  SELECT *, {STREET_DISTRICT} AS districtName FROM street_reports
), outcomes AS (
  SELECT *, {STREET_DISTRICT} AS districtName FROM outcome_reports
), crimes AS (
  SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude,
         s.crime_type AS crimeType,
         coalesce(o.outcome_type, s.last_outcome_category) AS lastOutcome
  FROM street s
  LEFT JOIN outcomes o ON s.crime_id = o.crime_id AND s.districtName = o.districtName
)
"""

INGEST_CRIMES = CRIMES_CTE + "SELECT * FROM crimes"

READ_STREET_FEED = f"""
SELECT crime_id AS crimeId, month, reported_by AS reportedBy, falls_within AS fallsWithin,
       longitude, latitude, location, lsoa_code AS LSOACode, lsoa_name AS LSOAName,
       crime_type AS crimeType, last_outcome_category AS lastOutcome, context,
       {STREET_DISTRICT} AS districtName
FROM street_reports
"""

READ_OUTCOME_FEED = f"""
SELECT crime_id AS crimeId, month, reported_by AS reportedBy, falls_within AS fallsWithin,
       longitude, latitude, location, lsoa_code AS LSOACode, lsoa_name AS LSOAName,
       outcome_type AS lastOutcome, {STREET_DISTRICT} AS districtName
FROM outcome_reports
"""

DISTRICT_FROM_FILE = f"""
WITH paths AS (
  SELECT source_file AS filePath FROM street_reports
  UNION SELECT source_file FROM outcome_reports
  UNION SELECT file_path FROM feed_files
)
SELECT filePath, regexp_extract(filePath, '[^/]*$', 0) AS fileName,
       {duckdb_district("filePath")} AS districtName
FROM paths WHERE filePath IS NOT NULL
"""

CRIME_TYPES = CRIMES_CTE + "SELECT DISTINCT crimeType FROM crimes"

DISTRICTS = CRIMES_CTE + "SELECT DISTINCT districtName FROM crimes"

DISTRICT_CRIME_REPORT = CRIMES_CTE + """
SELECT districtName, crimeType, count(*) AS count FROM crimes
GROUP BY districtName, crimeType ORDER BY districtName, count DESC
"""

CRIME_TYPE_REPORT = CRIMES_CTE + """
SELECT crimeType, count(*) AS count FROM crimes GROUP BY crimeType ORDER BY count DESC
"""

REFRESH_ALL_REPORTS = CRIMES_CTE + """
SELECT 'crimeTypes' AS report, count(DISTINCT coalesce(crimeType, chr(0))) AS rowCount FROM crimes
UNION ALL SELECT 'districts', count(DISTINCT districtName) FROM crimes
UNION ALL SELECT 'crimesByDistrict', count(*) FROM (SELECT DISTINCT districtName, crimeType FROM crimes)
UNION ALL SELECT 'crimesByCrimeType', count(DISTINCT coalesce(crimeType, chr(0))) FROM crimes
"""

OUTCOME_CATEGORY_COUNTS = CRIMES_CTE + """
SELECT lastOutcome, count(*) AS count FROM crimes GROUP BY lastOutcome ORDER BY count DESC
"""

CRIME_SHARE_BY_DISTRICT = CRIMES_CTE + """
SELECT districtName, crimeType, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY districtName) AS share
FROM crimes GROUP BY districtName, crimeType
"""

OUTCOME_DISTRIBUTION_BY_TYPE = CRIMES_CTE + """
SELECT crimeType, lastOutcome, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY crimeType) AS share
FROM crimes GROUP BY crimeType, lastOutcome
"""

DISTRICT_TYPE_RANK = CRIMES_CTE + """
SELECT crimeType, districtName, count(*) AS count,
       CAST(dense_rank() OVER (PARTITION BY crimeType ORDER BY count(*) DESC) AS INTEGER) AS denseRank,
       count(*) / sum(count(*)) OVER (PARTITION BY crimeType) AS shareOfType
FROM crimes GROUP BY crimeType, districtName
"""

REGION_CRIME_COUNTS = CRIMES_CTE + """
SELECT f.region_name AS regionName, c.crimeType, count(*) AS count
FROM crimes c LEFT JOIN forces f ON replace(f.slug, '-', ' ') = c.districtName
GROUP BY f.region_name, c.crimeType
"""

FANOUT_BY_DISTRICT = CRIMES_CTE + """
, s AS (SELECT districtName, count(*) AS streetRows FROM street GROUP BY districtName)
, c AS (SELECT districtName, count(*) AS crimesRows FROM crimes GROUP BY districtName)
SELECT s.districtName, s.streetRows, c.crimesRows, c.crimesRows - s.streetRows AS extraRows,
       c.crimesRows / s.streetRows AS ratio
FROM s JOIN c USING (districtName)
"""

# Shared pieces for the statements below.
_VALID = "coalesce(regexp_full_match({m}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"
_IDX = "(CAST(substr({m}, 1, 4) AS INTEGER) * 12 + CAST(substr({m}, 6, 2) AS INTEGER) - 1)"
_DEC = "coalesce(regexp_full_match({x}, '-?[0-9]+([.][0-9]+)?'), false)"


def valid_month_sql(m):
    """DuckDB: true when ``m`` is a valid ``YYYY-MM`` month text."""
    return _VALID.format(m=m)


def month_index_sql(m):
    """DuckDB: ``year * 12 + month - 1`` for a valid month text, else null."""
    return f"CASE WHEN {valid_month_sql(m)} THEN {_IDX.format(m=m)} END"


# Unicode white space for RE2 (DuckDB's regular expressions).
WHITE_SPACE = r"[\s\x{85}\p{Z}]"


def plain_decimal_sql(x):
    """DuckDB: true when ``x`` is a plain decimal number text."""
    return _DEC.format(x=x)


FEEDS_CTE = f"""
WITH street AS (
  SELECT *, {STREET_DISTRICT} AS districtName FROM street_reports
), outcomes AS (
  SELECT *, {STREET_DISTRICT} AS districtName FROM outcome_reports
)
"""

REPEATED_CRIME_IDS = FEEDS_CTE + """
, s AS (SELECT crime_id, districtName, count(*) AS streetRows FROM street
        WHERE crime_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
, d AS (SELECT crime_id, districtName, count(*) AS distinctRows
        FROM (SELECT DISTINCT * FROM street WHERE crime_id IS NOT NULL) GROUP BY ALL)
, o AS (SELECT crime_id, districtName, count(*) AS outcomeRows FROM outcomes
        WHERE crime_id IS NOT NULL GROUP BY ALL)
SELECT s.crime_id AS crimeId, s.districtName, s.streetRows, d.distinctRows,
       coalesce(o.outcomeRows, 0) AS outcomeRows,
       s.streetRows * CASE WHEN coalesce(o.outcomeRows, 0) > 0 THEN o.outcomeRows ELSE 1 END AS crimesRows
FROM s JOIN d USING (crime_id, districtName) LEFT JOIN o USING (crime_id, districtName)
"""

CROSS_DISTRICT_IDS = FEEDS_CTE + """
SELECT crime_id AS crimeId, list_sort(list(DISTINCT districtName)) AS districts, count(*) AS rowCount
FROM street WHERE crime_id IS NOT NULL GROUP BY crime_id HAVING count(DISTINCT districtName) >= 2
"""

ORPHAN_OUTCOMES = FEEDS_CTE + """
SELECT o.crime_id AS crimeId, o.districtName, o.month, o.outcome_type AS outcomeType,
       o.source_file AS sourceFile,
       CASE WHEN o.crime_id IS NULL THEN 'null_id'
            WHEN EXISTS (SELECT 1 FROM street s WHERE s.crime_id = o.crime_id) THEN 'other_district'
            ELSE 'no_incident' END AS reason
FROM outcomes o
WHERE NOT EXISTS (SELECT 1 FROM street s WHERE s.crime_id = o.crime_id AND s.districtName = o.districtName)
"""

INCIDENTS_WITHOUT_OUTCOME = FEEDS_CTE + """
SELECT s.crime_id AS crimeId, s.districtName, s.month, s.crime_type AS crimeType,
       s.last_outcome_category AS lastOutcome
FROM street s
WHERE s.crime_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.crime_id = s.crime_id AND o.districtName = s.districtName)
"""

OUTCOME_CHANGE_COUNTS = FEEDS_CTE + """
SELECT s.districtName, s.last_outcome_category AS streetOutcome, o.outcome_type AS feedOutcome,
       count(*) AS pairs
FROM street s JOIN outcomes o ON s.crime_id = o.crime_id AND s.districtName = o.districtName
GROUP BY ALL
"""

LOCATION_TEXT_CONFLICTS = FEEDS_CTE + """
SELECT s.districtName, count(*) AS pairs,
       count(*) FILTER (WHERE s.location = o.location) AS same,
       count(*) FILTER (WHERE s.location <> o.location AND lower(s.location) = lower(o.location)) AS caseOnly,
       count(*) FILTER (WHERE lower(s.location) <> lower(o.location)) AS other
FROM street s JOIN outcomes o ON s.crime_id = o.crime_id AND s.districtName = o.districtName
WHERE s.location IS NOT NULL AND o.location IS NOT NULL
GROUP BY ALL
"""

OUTCOME_LAG_HISTOGRAM = FEEDS_CTE + f"""
SELECT s.districtName, CAST({month_index_sql('o.month')} - {month_index_sql('s.month')} AS INTEGER) AS lagMonths, count(*) AS pairs
FROM street s JOIN outcomes o ON s.crime_id = o.crime_id AND s.districtName = o.districtName
WHERE {valid_month_sql('s.month')} AND {valid_month_sql('o.month')}
GROUP BY ALL
"""

OUTCOME_COVERAGE_BY_DISTRICT = FEEDS_CTE + """
, inc AS (SELECT DISTINCT districtName, month, crime_id FROM street WHERE crime_id IS NOT NULL)
SELECT districtName, month, count(*) AS incidents,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM outcomes o
                                      WHERE o.crime_id = inc.crime_id AND o.districtName = inc.districtName)) AS covered,
       covered / incidents AS share
FROM inc GROUP BY ALL
"""

LATEST_OUTCOME_PER_INCIDENT = FEEDS_CTE + f"""
, k AS (SELECT DISTINCT crime_id, districtName FROM street WHERE crime_id IS NOT NULL)
, m AS (SELECT * FROM outcomes WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL AND {valid_month_sql('month')})
, agg AS (SELECT crime_id, districtName, count(*) AS outcomeRows, max(month) AS latestMonth FROM m GROUP BY ALL)
SELECT k.crime_id AS crimeId, k.districtName, coalesce(agg.outcomeRows, 0) AS outcomeRows, agg.latestMonth,
       (SELECT max(m.outcome_type) FROM m WHERE m.crime_id = k.crime_id AND m.districtName = k.districtName
          AND m.month = agg.latestMonth) AS latestOutcome
FROM k LEFT JOIN agg USING (crime_id, districtName)
"""

FIRST_OUTCOME_LAG_BY_DISTRICT = FEEDS_CTE + f"""
, f AS (SELECT crime_id, districtName, min({month_index_sql('month')}) AS firstIdx FROM outcomes
        WHERE crime_id IS NOT NULL AND {valid_month_sql('month')} GROUP BY ALL)
, lags AS (SELECT s.districtName, f.firstIdx - {month_index_sql('s.month')} AS lag
           FROM street s JOIN f ON s.crime_id = f.crime_id AND s.districtName = f.districtName
           WHERE {valid_month_sql('s.month')})
SELECT districtName, count(*) AS incidents,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS medianLag, avg(lag) AS meanLag
FROM lags GROUP BY ALL
"""

MONTHLY_COUNTS = FEEDS_CTE + """
SELECT districtName, month, crime_type AS crimeType, count(*) AS count FROM street GROUP BY ALL
"""

DISTINCT_INCIDENT_COUNTS = FEEDS_CTE + """
SELECT districtName, crime_type AS crimeType, count(*) AS streetRows,
       count(DISTINCT crime_id) + count(*) FILTER (WHERE crime_id IS NULL) AS incidents
FROM street GROUP BY ALL
"""

COUNT_CUBE = FEEDS_CTE + f"""
SELECT districtName, crime_type AS crimeType,
       CASE WHEN {valid_month_sql('month')} THEN CAST(substr(month, 1, 4) AS INTEGER) END AS year,
       CAST(grouping(districtName, crime_type, year) AS INTEGER) AS groupingId, count(*) AS count
FROM street GROUP BY CUBE (districtName, crime_type, year)
"""

TOP_CRIME_TYPES_PER_DISTRICT = FEEDS_CTE + """
, c AS (SELECT districtName, crime_type AS crimeType, count(*) AS count FROM street
        WHERE crime_type IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY districtName ORDER BY count DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""

TOP_LSOA_HOTSPOTS = """
WITH c AS (SELECT crime_type AS crimeType, lsoa_code AS lsoaCode, count(*) AS count FROM street_reports
           WHERE crime_type IS NOT NULL AND lsoa_code IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY crimeType ORDER BY count DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""

LSOA_CRIME_COUNTS = """
SELECT s.lsoa_code AS lsoaCode, s.crime_type AS crimeType, count(*) AS count,
       (SELECT min(a.lsoa_name) FROM lsoa_areas a WHERE a.lsoa_code = s.lsoa_code) AS listedName
FROM street_reports s GROUP BY ALL
"""

UNKNOWN_LSOA_CODES = """
SELECT 'street' AS feed, lsoa_code AS lsoaCode, count(*) AS rowCount FROM street_reports
WHERE lsoa_code IS NOT NULL AND lsoa_code NOT IN (SELECT lsoa_code FROM lsoa_areas) GROUP BY ALL
UNION ALL
SELECT 'outcomes', lsoa_code, count(*) FROM outcome_reports
WHERE lsoa_code IS NOT NULL AND lsoa_code NOT IN (SELECT lsoa_code FROM lsoa_areas) GROUP BY ALL
"""

LSOA_NAME_CONFLICTS = """
WITH p AS (
  SELECT lsoa_code, lsoa_name FROM street_reports
  UNION SELECT lsoa_code, lsoa_name FROM outcome_reports
  UNION SELECT lsoa_code, lsoa_name FROM lsoa_areas
)
SELECT lsoa_code AS lsoaCode, list_sort(list(lsoa_name)) AS names,
       (SELECT min(a.lsoa_name) FROM lsoa_areas a WHERE a.lsoa_code = p.lsoa_code) AS listedName
FROM p WHERE lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL
GROUP BY lsoa_code HAVING count(*) >= 2
"""

CRIME_TYPE_VARIANTS = f"""
WITH r AS (SELECT crime_type AS crimeType, count(*) AS rowCount FROM street_reports
           WHERE crime_type IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lower(trim(regexp_replace(crimeType, '{WHITE_SPACE}+', ' ', 'g'))) AS canonicalType FROM r)
SELECT crimeType, canonicalType, rowCount, count(*) OVER (PARTITION BY canonicalType) AS variants FROM c
"""

GRID_CELL_COUNTS = FEEDS_CTE + f"""
SELECT districtName, crime_type AS crimeType,
       CAST(floor(CAST(latitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cellRow,
       CAST(floor(CAST(longitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cellCol, count(*) AS count
FROM street WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')} GROUP BY ALL
"""

REPEAT_LOCATIONS = FEEDS_CTE + """
SELECT districtName, month, latitude, longitude, count(*) AS rowCount, count(DISTINCT crime_type) AS crimeTypes
FROM street WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
"""

_BAD_COORDS = f"""(
  ((latitude IS NULL) <> (longitude IS NULL))
  OR (latitude IS NOT NULL AND NOT {plain_decimal_sql('latitude')})
  OR (longitude IS NOT NULL AND NOT {plain_decimal_sql('longitude')})
  OR ({plain_decimal_sql('latitude')} AND abs(CAST(latitude AS DOUBLE)) > 90)
  OR ({plain_decimal_sql('longitude')} AND abs(CAST(longitude AS DOUBLE)) > 180))"""

VALIDATE_STREET_FEED = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {_BAD_COORDS} THEN 'bad_coordinates' END,
      CASE WHEN {STREET_DISTRICT} = '' THEN 'bad_file' END,
      CASE WHEN NOT {valid_month_sql('month')} THEN 'bad_month' END,
      CASE WHEN crime_type IS NULL OR regexp_full_match(crime_type, '{WHITE_SPACE}*') THEN 'missing_crime_type' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM street_reports)
WHERE len(reasons) > 0
"""

VALIDATE_OUTCOME_FEED = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {_BAD_COORDS} THEN 'bad_coordinates' END,
      CASE WHEN {STREET_DISTRICT} = '' THEN 'bad_file' END,
      CASE WHEN NOT {valid_month_sql('month')} THEN 'bad_month' END,
      CASE WHEN crime_id IS NULL OR regexp_full_match(crime_id, '{WHITE_SPACE}*') THEN 'missing_crime_id' END,
      CASE WHEN outcome_type IS NULL OR regexp_full_match(outcome_type, '{WHITE_SPACE}*') THEN 'missing_outcome' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM outcome_reports)
WHERE len(reasons) > 0
"""

DUPLICATE_STREET_ROWS = """
SELECT *, count(*) AS copies FROM street_reports GROUP BY ALL HAVING count(*) >= 2
"""

LATE_STREET_ROWS = f"""
WITH r AS (SELECT crime_id AS crimeId, month, substr(regexp_extract(source_file, '[^/]*$', 0), 1, 7) AS filePeriod,
                  source_file AS sourceFile FROM street_reports)
SELECT crimeId, month, filePeriod, CAST({month_index_sql('filePeriod')} - {month_index_sql('month')} AS INTEGER) AS monthsLate, sourceFile
FROM r WHERE month IS NULL OR month <> filePeriod
"""

_SLUG = ("regexp_extract(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$', 0), "
         "'^[^.]*', 0), '-+$', ''), '^[^-]*-[^-]*-(.*)-[^-]*$', 1)")

FORCE_NAME_MISMATCH = f"""
SELECT f.slug AS forceSlug, s.falls_within AS fallsWithin, count(*) AS rowCount
FROM street_reports s JOIN forces f ON {_SLUG} = f.slug
WHERE s.falls_within IS NULL OR s.falls_within <> f.force_name
GROUP BY ALL
"""

COORDINATES_OUTSIDE_FORCE = f"""
WITH r AS (SELECT s.*, f.*, CAST(latitude AS DOUBLE) AS y, CAST(longitude AS DOUBLE) AS x
           FROM street_reports s JOIN forces f ON {_SLUG} = f.slug
           WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')})
SELECT crime_id AS crimeId, replace(slug, '-', ' ') AS districtName, latitude, longitude, source_file AS sourceFile,
       (x BETWEEN min_latitude AND max_latitude AND y BETWEEN min_longitude AND max_longitude) AS swapped
FROM r WHERE NOT (y BETWEEN min_latitude AND max_latitude AND x BETWEEN min_longitude AND max_longitude)
"""

FEED_FILE_PROFILE = """
WITH found AS (
  SELECT source_file AS filePath, 'street' AS feed, count(*) AS rowCount,
         count(*) FILTER (WHERE crime_id IS NULL) AS nullIdRows, count(DISTINCT crime_id) AS distinctIds,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM street_reports d WHERE d.source_file = s.source_file)) AS repeatedRows
  FROM street_reports s GROUP BY source_file
  UNION ALL
  SELECT source_file, 'outcomes', count(*), count(*) FILTER (WHERE crime_id IS NULL), count(DISTINCT crime_id),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM outcome_reports d WHERE d.source_file = o.source_file))
  FROM outcome_reports o GROUP BY source_file
), listed AS (SELECT DISTINCT file_path AS filePath, feed FROM feed_files)
SELECT coalesce(l.filePath, f.filePath) AS filePath, coalesce(l.feed, f.feed) AS feed,
       l.filePath IS NOT NULL AS listed,
       coalesce(f.rowCount, 0) AS rowCount, coalesce(f.nullIdRows, 0) AS nullIdRows,
       coalesce(f.distinctIds, 0) AS distinctIds, coalesce(f.repeatedRows, 0) AS repeatedRows
FROM listed l FULL JOIN found f ON l.filePath = f.filePath AND l.feed = f.feed
"""

MISSING_FEED_MONTHS = f"""
WITH span AS (SELECT min({month_index_sql('period')}) AS lo, max({month_index_sql('period')}) AS hi FROM feed_files),
months AS (SELECT unnest(range(lo, hi + 1)) AS m FROM span),
grid AS (SELECT slug AS forceSlug, printf('%04d-%02d', m // 12, m % 12 + 1) AS period, feed
         FROM forces, months, (VALUES ('street'), ('outcomes')) v(feed))
SELECT * FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM feed_files f WHERE f.force_slug = g.forceSlug AND f.period = g.period AND f.feed = g.feed)
"""

FORCE_DELIVERY_DELAYS = """
WITH d AS (SELECT force_slug AS forceSlug, feed,
                  CAST(floor((epoch(published_at) - epoch(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH)) / 86400) AS INTEGER) AS delayDays
           FROM feed_files)
SELECT forceSlug, feed, count(*) AS files, CAST(quantile_disc(delayDays, 0.5) AS INTEGER) AS medianDelay,
       max(delayDays) AS maxDelay, count(*) FILTER (WHERE delayDays > 60) AS lateFiles
FROM d GROUP BY ALL
"""

_FILLED = FEEDS_CTE + f"""
, v AS (SELECT districtName, crime_type AS crimeType, {month_index_sql('month')} AS m FROM street WHERE {valid_month_sql('month')})
, c AS (SELECT districtName, crimeType, m, count(*) AS monthCount FROM v GROUP BY ALL)
, span AS (SELECT min(m) AS lo, max(m) AS hi FROM v)
, months AS (SELECT unnest(range(lo, hi + 1)) AS m FROM span)
, pairs AS (SELECT DISTINCT districtName, crimeType FROM c)
, filled AS (
  SELECT p.districtName, p.crimeType, months.m, coalesce(c.monthCount, 0) AS monthCount
  FROM pairs p CROSS JOIN months
  LEFT JOIN c ON c.districtName = p.districtName AND c.crimeType IS NOT DISTINCT FROM p.crimeType AND c.m = months.m)
"""

ROLLING_TWELVE_MONTH_COUNTS = _FILLED + """
SELECT districtName, crimeType, printf('%04d-%02d', m // 12, m % 12 + 1) AS month, monthCount,
       sum(monthCount) OVER (PARTITION BY districtName, crimeType ORDER BY m ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing12
FROM filled
"""

ANOMALOUS_MONTHS = _FILLED + """
, s AS (SELECT *, count(*) OVER w AS n, CAST(sum(monthCount) OVER w AS HUGEINT) AS s1,
               CAST(sum(monthCount * monthCount) OVER w AS HUGEINT) AS s2
        FROM filled WINDOW w AS (PARTITION BY districtName, crimeType ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT districtName, crimeType, printf('%04d-%02d', m // 12, m % 12 + 1) AS month, monthCount,
       s1 / 12 AS mean, sqrt(12 * s2 - s1 * s1) / 12 AS sd,
       (monthCount - s1 / 12) / (sqrt(12 * s2 - s1 * s1) / 12) AS zScore
FROM s WHERE n = 12 AND 12 * s2 - s1 * s1 > 0
  AND (12 * monthCount - s1) * (12 * monthCount - s1) > 9 * (12 * s2 - s1 * s1)
"""

MONTH_OVER_MONTH_CHANGE = FEEDS_CTE + f"""
, v AS (SELECT districtName, {month_index_sql('month')} AS m FROM street WHERE {valid_month_sql('month')})
, c AS (SELECT districtName, m, count(*) AS cnt FROM v GROUP BY ALL)
, span AS (SELECT districtName, unnest(range(min(m), max(m) + 1)) AS m FROM v GROUP BY districtName)
, f AS (SELECT span.districtName, span.m, coalesce(c.cnt, 0) AS count FROM span LEFT JOIN c USING (districtName, m))
, l AS (SELECT *, lag(count) OVER (PARTITION BY districtName ORDER BY m) AS previousCount FROM f)
SELECT districtName, printf('%04d-%02d', m // 12, m % 12 + 1) AS month, count, previousCount,
       count - previousCount AS change,
       CASE WHEN previousCount <> 0 THEN (count - previousCount) / previousCount END AS changePct
FROM l
"""

YEAR_OVER_YEAR_CHANGE = FEEDS_CTE + f"""
, c AS (SELECT districtName, crime_type AS crimeType, CAST(substr(month, 1, 4) AS INTEGER) AS year, count(*) AS count
        FROM street WHERE {valid_month_sql('month')} GROUP BY ALL)
, p AS (SELECT c.*,
          (SELECT p.count FROM c p WHERE p.districtName = c.districtName AND p.crimeType IS NOT DISTINCT FROM c.crimeType
             AND p.year = c.year - 1) AS prevSame,
          (SELECT min(p.year) FROM c p WHERE p.districtName = c.districtName AND p.crimeType IS NOT DISTINCT FROM c.crimeType) AS firstYear
        FROM c)
SELECT districtName, crimeType, year, count,
       CASE WHEN firstYear >= year THEN NULL ELSE coalesce(prevSame, 0) END AS previousCount,
       CASE WHEN firstYear < year AND coalesce(prevSame, 0) <> 0 THEN (count - prevSame) / prevSame END AS changePct
FROM p
"""

CRIMES_DEDUPLICATED = f"""
WITH street AS (
  SELECT *, {STREET_DISTRICT} AS districtName FROM (SELECT DISTINCT * FROM street_reports)
), outcomes AS (
  SELECT *, {STREET_DISTRICT} AS districtName FROM (SELECT DISTINCT * FROM outcome_reports)
)
SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
       coalesce(o.outcome_type, s.last_outcome_category) AS lastOutcome
FROM street s LEFT JOIN outcomes o ON s.crime_id = o.crime_id AND s.districtName = o.districtName
"""

OUTCOME_HISTORY = FEEDS_CTE + f"""
, k AS (SELECT DISTINCT crime_id, districtName FROM street WHERE crime_id IS NOT NULL)
, e AS (SELECT DISTINCT o.crime_id, o.districtName, o.month AS validFrom, o.outcome_type AS outcomeType
        FROM outcomes o JOIN k USING (crime_id, districtName)
        WHERE o.outcome_type IS NOT NULL AND {valid_month_sql('o.month')})
, m AS (SELECT crime_id, districtName, validFrom,
               lead(validFrom) OVER (PARTITION BY crime_id, districtName ORDER BY validFrom) AS validTo
        FROM (SELECT DISTINCT crime_id, districtName, validFrom FROM e))
SELECT e.crime_id AS crimeId, e.districtName, e.validFrom, m.validTo, e.outcomeType, m.validTo IS NULL AS isCurrent
FROM e JOIN m USING (crime_id, districtName, validFrom)
"""

NEAREST_LSOA_FOR_POINTS = f"""
WITH p AS (SELECT DISTINCT latitude, longitude FROM street_reports
           WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')}
             AND CAST(latitude AS DOUBLE) BETWEEN -90 AND 90 AND CAST(longitude AS DOUBLE) BETWEEN -180 AND 180),
d AS (SELECT p.latitude, p.longitude, a.lsoa_code,
             sqrt((CAST(p.latitude AS DOUBLE) - a.centroid_latitude) ** 2
                  + (CAST(p.longitude AS DOUBLE) - a.centroid_longitude) ** 2) AS distance
      FROM p, lsoa_areas a)
SELECT latitude, longitude, arg_min(lsoa_code, (distance, lsoa_code)) AS lsoaCode, min(distance) AS distance
FROM d GROUP BY latitude, longitude
"""

DUPLICATE_INCIDENT_CANDIDATES = FEEDS_CTE + """
, i AS (SELECT districtName, month, crime_type AS crimeType, latitude, longitude, location, crime_id, count(*) AS n
        FROM street WHERE crime_id IS NOT NULL AND month IS NOT NULL AND crime_type IS NOT NULL
          AND latitude IS NOT NULL AND longitude IS NOT NULL AND location IS NOT NULL GROUP BY ALL)
SELECT a.crime_id AS crimeIdA, b.crime_id AS crimeIdB, a.districtName, a.month, a.crimeType, a.latitude,
       a.longitude, a.location, a.n * b.n AS matchingRows
FROM i a JOIN i b USING (districtName, month, crimeType, latitude, longitude, location)
WHERE a.crime_id < b.crime_id
"""

HOT_CELL_REGIONS = f"""
WITH RECURSIVE cells AS (
  SELECT {STREET_DISTRICT} AS districtName,
         CAST(floor(CAST(latitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cellRow,
         CAST(floor(CAST(longitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS cellCol, count(*) AS count
  FROM street_reports WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')} GROUP BY ALL HAVING count(*) >= 50
), edges AS (
  SELECT a.districtName, a.cellRow AS r1, a.cellCol AS c1, b.cellRow AS r2, b.cellCol AS c2
  FROM cells a JOIN cells b ON a.districtName = b.districtName
   AND abs(a.cellRow - b.cellRow) <= 1 AND abs(a.cellCol - b.cellCol) <= 1
), reach(districtName, r1, c1, r2, c2) AS (
  SELECT districtName, cellRow, cellCol, cellRow, cellCol FROM cells
  UNION
  SELECT reach.districtName, reach.r1, reach.c1, e.r2, e.c2
  FROM reach JOIN edges e ON reach.districtName = e.districtName AND reach.r2 = e.r1 AND reach.c2 = e.c1
), top AS (
  SELECT districtName, r1, c1, min(r2) AS rootRow, count(*) AS regionCells FROM reach GROUP BY ALL
), root AS (
  SELECT t.districtName, t.r1, t.c1, t.rootRow, min(r.c2) AS rootCol, t.regionCells
  FROM top t JOIN reach r ON r.districtName = t.districtName AND r.r1 = t.r1 AND r.c1 = t.c1 AND r.r2 = t.rootRow
  GROUP BY ALL
)
SELECT c.districtName, c.cellRow, c.cellCol, c.count, root.rootRow, root.rootCol, root.regionCells
FROM cells c JOIN root ON root.districtName = c.districtName AND root.r1 = c.cellRow AND root.c1 = c.cellCol
"""

HOTSPOT_DENSITY_CLUSTERS = f"""
WITH RECURSIVE pts AS (
  SELECT {STREET_DISTRICT} AS districtName, month, latitude, longitude, count(*) AS weight,
         CAST(latitude AS DOUBLE) AS y, CAST(longitude AS DOUBLE) AS x, latitude || ',' || longitude AS id
  FROM street_reports WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')} GROUP BY ALL
), nb AS (
  SELECT a.districtName, a.month, a.id AS src, b.id AS dst, b.weight
  FROM pts a JOIN pts b ON a.districtName = b.districtName AND a.month IS NOT DISTINCT FROM b.month
   AND abs(a.y - b.y) <= 0.0021 AND abs(a.x - b.x) <= 0.0021
  WHERE sqrt((a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x)) <= 0.002
), core AS (
  SELECT p.*, d.neighbourRows FROM pts p
  JOIN (SELECT districtName, month, src, sum(weight) AS neighbourRows FROM nb GROUP BY ALL) d
    ON d.districtName = p.districtName AND d.month IS NOT DISTINCT FROM p.month AND d.src = p.id
  WHERE d.neighbourRows >= 15
), ce AS (
  SELECT nb.districtName, nb.month, nb.src, nb.dst FROM nb
  JOIN core a ON a.districtName = nb.districtName AND a.month IS NOT DISTINCT FROM nb.month AND a.id = nb.src
  JOIN core b ON b.districtName = nb.districtName AND b.month IS NOT DISTINCT FROM nb.month AND b.id = nb.dst
), reach(districtName, month, src, dst) AS (
  SELECT districtName, month, id, id FROM core
  UNION
  SELECT reach.districtName, reach.month, reach.src, ce.dst
  FROM reach JOIN ce ON reach.districtName = ce.districtName AND reach.month IS NOT DISTINCT FROM ce.month
   AND reach.dst = ce.src
)
SELECT c.districtName, c.month, c.latitude, c.longitude, c.weight, c.neighbourRows, min(r.dst) AS clusterKey
FROM core c JOIN reach r ON r.districtName = c.districtName AND r.month IS NOT DISTINCT FROM c.month AND r.src = c.id
GROUP BY ALL
"""

WRITE_CRIMES_BY_MONTH = f"""
WITH street AS (SELECT *, {STREET_DISTRICT} AS districtName FROM street_reports),
outcomes AS (SELECT *, {STREET_DISTRICT} AS districtName FROM outcome_reports)
SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
       coalesce(o.outcome_type, s.last_outcome_category) AS lastOutcome, s.month
FROM street s LEFT JOIN outcomes o ON s.crime_id = o.crime_id AND s.districtName = o.districtName
"""

MERGE_OUTCOME_STATUS = f"""
WITH c AS (SELECT crime_id, {STREET_DISTRICT} AS districtName, month, outcome_type FROM outcome_reports
           WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL AND {valid_month_sql('month')}),
l AS (SELECT crime_id, districtName, max(month) AS latestMonth,
             count(DISTINCT month) FILTER (WHERE month > '2021-12') AS updates FROM c GROUP BY ALL)
SELECT l.crime_id AS crimeId, l.districtName, l.latestMonth, max(c.outcome_type) AS latestOutcome, l.updates
FROM l JOIN c ON c.crime_id = l.crime_id AND c.districtName = l.districtName AND c.month = l.latestMonth
GROUP BY ALL
"""

INCIDENT_STATUS_AS_OF = FEEDS_CTE + f"""
, c AS (SELECT crime_id, districtName, month, outcome_type FROM outcomes
        WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL AND {valid_month_sql('month')} AND month <= '2021-12')
, l AS (SELECT crime_id, districtName, max(month) AS statusMonth FROM c GROUP BY ALL)
, st AS (SELECT l.crime_id, l.districtName, l.statusMonth, max(c.outcome_type) AS status
         FROM l JOIN c ON c.crime_id = l.crime_id AND c.districtName = l.districtName AND c.month = l.statusMonth
         GROUP BY ALL)
SELECT s.crime_id AS crimeId, s.districtName, s.month, st.statusMonth,
       CASE WHEN st.statusMonth IS NOT NULL THEN st.status ELSE s.last_outcome_category END AS status
FROM street s LEFT JOIN st ON st.crime_id = s.crime_id AND st.districtName = s.districtName
WHERE s.crime_id IS NOT NULL AND {valid_month_sql('s.month')} AND s.month <= '2021-12'
"""


def _null_profile(table, columns, text_columns):
    parts = []
    for c in columns:
        blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '{WHITE_SPACE}*'))" if c in text_columns else "0"
        parts.append(
            f"SELECT '{table}' AS tableName, '{c}' AS columnName, count(*) AS rowCount, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nullCount, {blank} AS blankCount, "
            f"count(DISTINCT {c}) AS distinctCount FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_STREET_TEXT = ["crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
                "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category", "context", "source_file"]
_OUTCOME_TEXT = ["crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
                 "lsoa_code", "lsoa_name", "outcome_type", "source_file"]

COLUMN_NULL_PROFILE = (
    _null_profile("street_reports", _STREET_TEXT + ["published_at"], _STREET_TEXT)
    + "\nUNION ALL\n"
    + _null_profile("outcome_reports", _OUTCOME_TEXT + ["published_at"], _OUTCOME_TEXT)
)

CRIME_TYPE_FIRST_SEEN = FEEDS_CTE + f"""
SELECT crime_type AS crimeType, lower(trim(regexp_replace(crime_type, '{WHITE_SPACE}+', ' ', 'g'))) AS canonicalType,
       min(CASE WHEN {valid_month_sql('month')} THEN month END) AS firstMonth,
       max(CASE WHEN {valid_month_sql('month')} THEN month END) AS lastMonth,
       count(*) AS rowCount, count(DISTINCT districtName) AS districts
FROM street WHERE crime_type IS NOT NULL GROUP BY crime_type
"""

STALE_INCIDENT_STATUS = FEEDS_CTE + f"""
, s AS (SELECT *, left(regexp_extract(source_file, '[^/]*$', 0), 7) AS seen FROM street WHERE crime_id IS NOT NULL)
, i AS (SELECT crime_id, districtName, max(seen) AS seen, any_value(last_outcome_category) AS status
        FROM s WHERE {valid_month_sql('seen')} GROUP BY crime_id, districtName
        HAVING count(DISTINCT last_outcome_category) + max(CAST(last_outcome_category IS NULL AS INT)) = 1)
SELECT i.crime_id AS crimeId, i.districtName, status, count(*) AS laterOutcomes, max(o.month) AS latestMonth,
       bool_or(o.outcome_type IS DISTINCT FROM status) AS contradicted
FROM i JOIN outcomes o ON o.crime_id = i.crime_id AND o.districtName = i.districtName AND o.month > seen
WHERE o.outcome_type IS NOT NULL AND {valid_month_sql('o.month')} GROUP BY i.crime_id, i.districtName, status
"""

FORCE_BOUNDARY_REPORT = f"""
WITH r AS (SELECT {_SLUG} AS slug, CAST(latitude AS DOUBLE) AS y, CAST(longitude AS DOUBLE) AS x
           FROM street_reports WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')})
, p AS (SELECT f.force_id, y BETWEEN f.min_latitude AND f.max_latitude AND x BETWEEN f.min_longitude AND f.max_longitude AS own,
        EXISTS (SELECT 1 FROM forces g WHERE g.force_id <> f.force_id
                AND g.min_latitude <= f.max_latitude AND f.min_latitude <= g.max_latitude
                AND g.min_longitude <= f.max_longitude AND f.min_longitude <= g.max_longitude
                AND y BETWEEN g.min_latitude AND g.max_latitude AND x BETWEEN g.min_longitude AND g.max_longitude) AS near
        FROM r JOIN forces f USING (slug))
, c AS (SELECT force_id, count(*) AS n, count(*) FILTER (WHERE own AND NOT near) AS a, count(*) FILTER (WHERE own AND near) AS b,
        count(*) FILTER (WHERE near AND NOT own) AS c, count(*) FILTER (WHERE NOT near AND NOT own) AS d FROM p GROUP BY force_id)
SELECT force_id AS forceId, slug AS forceSlug, coalesce(n, 0) AS incidents, coalesce(a, 0) AS ownOnly, coalesce(b, 0) AS shared,
       coalesce(c, 0) AS neighbourOnly, coalesce(d, 0) AS elsewhere, (a + b) / n AS ownShare, (b + c) / n AS neighbourShare
FROM forces LEFT JOIN c USING (force_id)
"""

CRIMES_CHANGE_FEED = f"""
WITH street AS (SELECT *, {STREET_DISTRICT} AS d FROM street_reports)
, outcomes AS (SELECT *, {STREET_DISTRICT} AS d FROM outcome_reports)
, states AS (SELECT 1 AS sign, TIMESTAMPTZ '9999-01-01 00:00:00+00' AS until UNION ALL SELECT -1, TIMESTAMPTZ '2022-01-01 00:00:00+00')
, crimes AS (
  SELECT sign, s.crime_id AS crimeId, s.d AS districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
         coalesce(o.outcome_type, s.last_outcome_category) AS lastOutcome
  FROM states JOIN street s ON s.published_at < until
  LEFT JOIN outcomes o ON o.crime_id = s.crime_id AND o.d = s.d AND o.published_at < until)
SELECT * EXCLUDE (sign), CASE WHEN sum(sign) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(sign)) AS BIGINT) AS copies
FROM crimes GROUP BY ALL HAVING sum(sign) <> 0
"""

_MONTH_NUMBER = "(CAST(left({m}, 4) AS INT) * 12 + CAST(right({m}, 2) AS INT))"

OUTCOME_WAITING_CURVE = FEEDS_CTE + f"""
, s AS (SELECT crime_id, districtName, crime_type, min(month) AS first FROM street
        WHERE crime_id IS NOT NULL AND {valid_month_sql('month')} GROUP BY ALL)
, o AS (SELECT * FROM outcomes WHERE {valid_month_sql('month')})
, c AS (SELECT crime_type, {_MONTH_NUMBER.format(m='first')} AS a,
        (SELECT min({_MONTH_NUMBER.format(m='o.month')}) FROM o WHERE o.crime_id = s.crime_id AND o.districtName = s.districtName
         AND outcome_type IS NOT NULL) AS b,
        (SELECT max({_MONTH_NUMBER.format(m='o.month')}) FROM o WHERE o.districtName = s.districtName) AS z FROM s)
, w AS (SELECT crime_type AS crimeType, b IS NOT NULL AS done, CAST(CASE WHEN b IS NULL THEN z - a ELSE greatest(b - a, 0) END AS INT) AS months FROM c)
, g AS (SELECT crimeType, months, count(*) AS n, count(*) FILTER (WHERE done) AS resolved FROM w WHERE months >= 0 GROUP BY ALL)
, k AS (SELECT *, CAST(sum(n) OVER (PARTITION BY crimeType ORDER BY months DESC) AS BIGINT) AS atRisk FROM g)
SELECT crimeType, months, atRisk, resolved, product(1 - resolved / atRisk) OVER (PARTITION BY crimeType ORDER BY months) AS waitingShare FROM k
"""

NEAR_REPEAT_RATIOS = FEEDS_CTE + f"""
, r AS (SELECT DISTINCT * FROM street WHERE crime_type IS NOT NULL AND {valid_month_sql('month')}
        AND {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')})
, v AS (SELECT *, row_number() OVER () AS i, {_MONTH_NUMBER.format(m='month')} AS m, CAST(latitude AS DECIMAL(18, 8)) AS y,
        CAST(longitude AS DECIMAL(18, 8)) AS x FROM r WHERE abs(CAST(latitude AS DOUBLE)) <= 90 AND abs(CAST(longitude AS DOUBLE)) <= 180)
, p AS (SELECT a.districtName, a.crime_type AS crimeType, abs(a.m - b.m) <= 1 AS t,
        abs(a.y - b.y) <= 0.002 AND abs(a.x - b.x) <= 0.002
        AND CAST(round((a.y - b.y) * 100000000) AS HUGEINT) ** 2 + CAST(round((a.x - b.x) * 100000000) AS HUGEINT) ** 2 <= 40000000000 AS d
        FROM v a JOIN v b ON a.districtName = b.districtName AND a.crime_type = b.crime_type AND a.i < b.i
        WHERE a.crime_id IS DISTINCT FROM b.crime_id OR a.crime_id IS NULL)
, c AS (SELECT districtName, crimeType, count(*) AS pairs, count(*) FILTER (WHERE d) AS nearPlace, count(*) FILTER (WHERE t) AS nearTime,
        count(*) FILTER (WHERE d AND t) AS nearBoth FROM p GROUP BY ALL)
SELECT *, CAST(nearPlace AS DOUBLE) * nearTime / pairs AS expected, nearBoth / nullif(expected, 0) AS ratio FROM c
"""

REPAIR_STREET_FEED = f"""
WITH n AS (SELECT crime_type, lower(trim(regexp_replace(crime_type, '{WHITE_SPACE}+', ' ', 'g'))) AS canonical, count(*) AS n
           FROM street_reports WHERE crime_type IS NOT NULL GROUP BY ALL)
, u AS (SELECT crime_type, first_value(crime_type) OVER (PARTITION BY canonical ORDER BY n DESC, crime_type) AS usual FROM n)
, b AS (SELECT s.*, usual, {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')} AS plain, {_SLUG} AS slug,
        TRY_CAST(latitude AS DOUBLE) AS y, TRY_CAST(longitude AS DOUBLE) AS x FROM street_reports s LEFT JOIN u USING (crime_type))
, e AS (SELECT *, plain AND NOT EXISTS (SELECT 1 FROM forces f WHERE f.slug = b.slug AND y BETWEEN min_latitude AND max_latitude AND x BETWEEN min_longitude AND max_longitude)
        AND EXISTS (SELECT 1 FROM forces f WHERE f.slug = b.slug AND x BETWEEN min_latitude AND max_latitude AND y BETWEEN min_longitude AND max_longitude) AS swap,
        coalesce(regexp_full_match(month, '[0-9]{{4}}/(0[1-9]|1[0-2])'), false) AS slashed FROM b)
SELECT crime_id, CASE WHEN slashed THEN replace(month, '/', '-') ELSE month END AS month, reported_by, falls_within,
       CASE WHEN swap THEN latitude ELSE longitude END AS longitude, CASE WHEN swap THEN longitude ELSE latitude END AS latitude,
       location, lsoa_code, lsoa_name, usual AS crime_type, last_outcome_category, context, source_file, published_at,
       list_filter([CASE WHEN swap THEN 'coordinates' END, CASE WHEN usual <> crime_type THEN 'crime_type' END,
                    CASE WHEN slashed THEN 'month' END], lambda x: x IS NOT NULL) AS repairs
FROM e
"""

INCIDENT_CASE_FILES = FEEDS_CTE + """
, s AS (SELECT DISTINCT crime_id, districtName, {'month': month, 'crimeType': crime_type, 'latitude': latitude, 'longitude': longitude,
        'location': location, 'lsoaCode': lsoa_code, 'status': last_outcome_category} AS r FROM street WHERE crime_id IS NOT NULL)
, o AS (SELECT DISTINCT crime_id, districtName, {'month': month, 'outcomeType': outcome_type} AS r FROM outcomes WHERE crime_id IS NOT NULL)
, a AS (SELECT crime_id, districtName, list(r ORDER BY r.month NULLS FIRST, r.crimeType NULLS FIRST, r.latitude NULLS FIRST,
        r.longitude NULLS FIRST, r.location NULLS FIRST, r.lsoaCode NULLS FIRST, r.status NULLS FIRST) AS reports FROM s GROUP BY ALL)
, b AS (SELECT crime_id, districtName, list(r ORDER BY r.month NULLS FIRST, r.outcomeType NULLS FIRST) AS outcomes FROM o GROUP BY ALL)
SELECT crime_id AS crimeId, districtName, reports, coalesce(outcomes, []) AS outcomes FROM a LEFT JOIN b USING (crime_id, districtName)
"""

DENSITY_SURFACE = f"""
WITH c AS (SELECT crime_type AS crimeType, CAST(floor(CAST(latitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS y,
                  CAST(floor(CAST(longitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS x
           FROM street_reports WHERE {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')}
           AND abs(CAST(latitude AS DOUBLE)) <= 90 AND abs(CAST(longitude AS DOUBLE)) <= 180)
SELECT crimeType, y + a.i AS cellRow, x + b.i AS cellCol, sum((4 - abs(a.i)) * (4 - abs(b.i)) / 256) AS density,
       count(*) FILTER (WHERE a.i = 0 AND b.i = 0) AS incidents
FROM c, range(-3, 4) a(i), range(-3, 4) b(i) GROUP BY ALL
"""

LOCATION_NAME_VARIANTS = FEEDS_CTE + f"""
, l AS (SELECT districtName, location FROM street UNION ALL SELECT districtName, location FROM outcomes)
, n AS (SELECT districtName, lower(trim(regexp_replace(location, '{WHITE_SPACE}+', ' ', 'g'))) AS name, count(*) AS n
        FROM l WHERE location IS NOT NULL GROUP BY 1, 2)
SELECT a.districtName, a.name AS nameA, b.name AS nameB, a.n AS rowsA, b.n AS rowsB
FROM n a JOIN n b ON a.districtName = b.districtName AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE a.name <> '' AND len(list_filter(range(1, greatest(length(a.name), length(b.name)) + 1), lambda i:
    (length(a.name) = length(b.name) AND a.name[1:i-1] = b.name[1:i-1] AND a.name[i+1:] = b.name[i+1:])
    OR (length(a.name) < length(b.name) AND b.name[1:i-1] || b.name[i+1:] = a.name)
    OR (length(a.name) > length(b.name) AND a.name[1:i-1] || a.name[i+1:] = b.name))) > 0
"""

EMERGING_HOTSPOTS = FEEDS_CTE + f"""
, r AS (SELECT districtName AS d, crime_type AS c, {_MONTH_NUMBER.format(m='month')} AS m,
        CAST(floor(CAST(latitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS y, CAST(floor(CAST(longitude AS DECIMAL(38, 12)) * 100) AS BIGINT) AS x
        FROM street WHERE {valid_month_sql('month')} AND {plain_decimal_sql('latitude')} AND {plain_decimal_sql('longitude')}
        AND abs(CAST(latitude AS DOUBLE)) <= 90 AND abs(CAST(longitude AS DOUBLE)) <= 180)
, a AS (SELECT *, max(m) OVER (PARTITION BY d) - m AS age FROM r)
, g AS (SELECT d, c, k, count(*) AS n, count(*) FILTER (WHERE age < k) AS recent FROM a, range(1, 7) t(k) GROUP BY ALL)
, w AS (SELECT d, c, k, s, y - i AS y, x - j AS x, count(*) AS past, count(*) FILTER (WHERE age < k) AS incidents
        FROM a, range(1, 7) t(k), range(1, 6) u(s), range(0, 5) p(i), range(0, 5) q(j) WHERE i < s AND j < s GROUP BY ALL)
, e AS (SELECT w.*, n, past * recent / n AS expected FROM w JOIN g ON w.d = g.d AND w.c IS NOT DISTINCT FROM g.c AND w.k = g.k)
, f AS (SELECT *, incidents * ln(incidents / expected)
        + CASE WHEN n > incidents THEN (n - incidents) * ln((n - incidents) / (n - expected)) ELSE 0 END AS score FROM e WHERE incidents > expected)
, b AS (SELECT * FROM f QUALIFY score >= max(score) OVER (PARTITION BY d, c) * (1 - 1e-6))
SELECT d AS districtName, c AS crimeType, y AS cellRow, x AS cellCol, CAST(s AS INT) AS side, CAST(k AS INT) AS months, incidents, expected, score
FROM b QUALIFY row_number() OVER (PARTITION BY d, c ORDER BY s, k, y, x) = 1
"""
