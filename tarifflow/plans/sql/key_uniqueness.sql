-- Row, distinct-key and null counts of each table's key column.
WITH stats AS (
  SELECT 'policies' AS table_name, 'IDpol' AS column_name, count(*) AS rows,
         count(DISTINCT IDpol) AS keys, count(*) - count(IDpol) AS nulls FROM policies
  UNION ALL
  SELECT 'claims', 'IDpol', count(*), count(DISTINCT IDpol), count(*) - count(IDpol) FROM claims
  UNION ALL
  SELECT 'inforce_premiums', 'IDpol', count(*), count(DISTINCT IDpol), count(*) - count(IDpol)
  FROM inforce_premiums
  UNION ALL
  SELECT 'quotes', 'quote_id', count(*), count(DISTINCT quote_id), count(*) - count(quote_id) FROM quotes)
SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(keys AS BIGINT) AS keys,
  CAST(nulls AS BIGINT) AS nulls, keys = rows AND nulls = 0 AS is_unique
FROM stats
