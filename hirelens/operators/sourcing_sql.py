"""DuckDB statements that state what the sourcing queries return; ``:as_of`` is the as-of date."""

CHANNEL = r"COALESCE(NULLIF(lower(regexp_replace(channel, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ''), 'unknown')"

HIRING_CHANNEL_PERFORMANCE = f"""
WITH apps AS (SELECT DISTINCT application_id, status FROM applications),
applied AS (
  SELECT {CHANNEL} AS channel, count(*) AS applications, count(*) FILTER (status = 'Accepted') AS accepted,
         count(h.application_id) AS hires,
         count(*) FILTER (:as_of - started_on >= 365) AS could_stay,
         count(*) FILTER (:as_of - started_on >= 365 AND (left_on IS NULL OR left_on - started_on >= 365)) AS stayed
  FROM apps a LEFT JOIN application_channels USING (application_id) LEFT JOIN hires h USING (application_id)
  GROUP BY 1
),
paid AS (SELECT {CHANNEL} AS channel, CAST(COALESCE(sum(amount_cents), 0) AS BIGINT) AS cost FROM channel_costs GROUP BY 1),
all_channels AS (SELECT channel FROM applied UNION SELECT channel FROM paid)
SELECT channel, COALESCE(applications, 0), COALESCE(accepted, 0), COALESCE(accepted / NULLIF(applications, 0), 0),
       COALESCE(hires, 0), stayed / NULLIF(could_stay, 0), COALESCE(cost, 0), COALESCE(cost, 0) / NULLIF(hires, 0)
FROM all_channels LEFT JOIN applied USING (channel) LEFT JOIN paid USING (channel)
"""

SOURCE_OF_HIRE_QUALITY = """
WITH began AS (
  SELECT h.application_id, candidate_id, started_on, COALESCE(left_on < :as_of, false) AS gone,
         CASE WHEN left_on < :as_of THEN left_on ELSE :as_of END - started_on AS days
  FROM hires h JOIN (SELECT DISTINCT application_id, candidate_id FROM applications) USING (application_id)
  WHERE started_on <= :as_of AND (left_on IS NULL OR left_on >= started_on)
),
degrees AS (
  SELECT candidate_id, COALESCE(NULLIF(institution, ''), 'Unknown') AS institution, completion_year,
         CASE WHEN degree LIKE 'BSc%' THEN 'Bachelor' WHEN degree LIKE 'MSc%' OR degree LIKE 'MBA%' THEN 'Master'
              WHEN degree LIKE 'PhD%' THEN 'Doctorate' ELSE 'Other' END AS education_level
  FROM education
),
stays AS (
  SELECT DISTINCT institution, education_level, application_id, gone, days
  FROM began JOIN degrees USING (candidate_id) WHERE completion_year <= started_on
),
lengths AS (
  SELECT institution, education_level, days, count(*) FILTER (gone) AS n_left, count(*) AS n
  FROM stays GROUP BY ALL
),
at_risk AS (
  SELECT *, sum(n) OVER (PARTITION BY institution, education_level ORDER BY days DESC) AS at_least FROM lengths
),
staying AS (
  SELECT *, product(1 - n_left / at_least) OVER (PARTITION BY institution, education_level ORDER BY days) AS s FROM at_risk
)
SELECT institution, education_level, CAST(sum(n) AS BIGINT), CAST(sum(n_left) AS BIGINT),
       CAST(min(days) FILTER (n_left > 0 AND s <= 0.5 + 1e-9) AS INTEGER)
FROM staying GROUP BY 1, 2
"""
