"""A DuckDB statement that states what the search over job descriptions returns."""

from hirelens.operators.search import QUERIES

TERMS = r"unnest(regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}]+'))"

DESCRIPTION_SEARCH = f"""
WITH queries AS (SELECT unnest({list(QUERIES)}) AS query),
asked AS (SELECT DISTINCT query, {TERMS.format("query")} AS term FROM queries),
jobs AS (SELECT DISTINCT experience_id, candidate_id, description FROM work_experience WHERE candidate_id IS NOT NULL),
found AS (SELECT candidate_id, {TERMS.format("description")} AS term FROM jobs),
lengths AS (SELECT candidate_id, count(*) AS length FROM found GROUP BY 1),
totals AS (SELECT count(*) AS documents, avg(length) AS mean FROM lengths),
hits AS (SELECT term, candidate_id, count(*) AS f FROM found WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
holding AS (SELECT term, count(*) AS n FROM hits GROUP BY 1),
scores AS (
  SELECT query, candidate_id,
         round(sum(ln(1 + (documents - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN hits USING (term) JOIN holding USING (term) JOIN lengths USING (candidate_id), totals
  GROUP BY 1, 2
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, candidate_id) AS INTEGER) AS rank,
       candidate_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
