-- Ordered Gini index of the in-force premium within each region; NULL Region as 'NA'.
WITH {modelling},
flat AS (SELECT sum(ClaimAmount) / sum(Exposure) AS c FROM modelling),
rows_used AS (
  SELECT coalesce(m.Region, 'NA') AS Region, m.IDpol, m.pure_premium_capped_1MIL AS y, flat.c AS b,
    p.annual_premium AS p
  FROM modelling m JOIN inforce_premiums p ON m.IDpol = p.IDpol CROSS JOIN flat
  WHERE m.pure_premium_capped_1MIL IS NOT NULL AND flat.c IS NOT NULL AND p.annual_premium IS NOT NULL),
curve AS (
  SELECT Region, y, b,
    sum(y) OVER (PARTITION BY Region ORDER BY CASE WHEN b = 0 THEN 1 ELSE 0 END, coalesce(p / nullif(b, 0), 0), IDpol
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_y
  FROM rows_used)
SELECT Region, CAST(count(*) AS BIGINT) AS policies,
  CASE WHEN sum(y) = 0 OR sum(b) = 0 THEN NULL
       ELSE 1 - sum((2 * cum_y - y) * b) / (sum(y) * sum(b)) END AS gini
FROM curve GROUP BY Region
