"""Expected-result SQL (DuckDB dialect) for the record-linkage operators with an exact answer."""

from __future__ import annotations

DUPLICATE_CANDIDATE_EMAILS = r"""
WITH k AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, candidate_id FROM candidates
)
SELECT email_key, count(DISTINCT candidate_id) AS n_candidates, list(DISTINCT candidate_id ORDER BY candidate_id)
  AS candidate_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(DISTINCT candidate_id) >= 2
"""
