-- Statements safe to explain: trimmed text of 1 to 12,000 characters, no $n parameter, starting
-- with a query or DML verb and without session or maintenance commands as whole words.
WITH t AS (SELECT id, regexp_replace(query_text, '^\s+|\s+$', '', 'g') AS statement FROM query_log)
SELECT id, statement FROM t
WHERE length(statement) BETWEEN 1 AND 12000
  AND NOT regexp_matches(statement, '\$[0-9]')
  AND regexp_matches(statement, '(?i)^(SELECT|WITH|INSERT|UPDATE|DELETE)')
  AND NOT regexp_matches(statement, '(?i)\b(EXECUTE|COMMIT|BEGIN|ROLLBACK|LISTEN|COPY|VACUUM|ALTER|DROP)\b')
