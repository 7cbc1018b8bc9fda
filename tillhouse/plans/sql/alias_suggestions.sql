-- DuckDB counts edits in bytes. No alias has a character outside ASCII, so one stand-in byte for
-- each such character gives the distance in code points.
SELECT
  raw_spelling,
  row_count,
  spelling AS nearest_spelling,
  country_code,
  levenshtein(narrowed, spelling)::INTEGER AS distance
FROM (
  SELECT
    raw_spelling,
    regexp_replace(raw_spelling, '[^\x00-\x7f]', '?', 'g') AS narrowed,
    count(*) AS row_count
  FROM (SELECT upper(trim(country, ' ')) AS raw_spelling FROM orders_raw)
  GROUP BY raw_spelling
)
LEFT JOIN country_aliases ON levenshtein(narrowed, spelling) <= 2
WHERE raw_spelling <> '' AND raw_spelling NOT IN (SELECT spelling FROM country_aliases)
QUALIFY row_number() OVER (PARTITION BY raw_spelling ORDER BY distance, spelling) = 1
