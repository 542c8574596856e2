-- Ordered Lorenz curve of the in-force premium against the flat premium, with the origin point.
WITH {modelling},
flat AS (SELECT sum(ClaimAmount) / sum(Exposure) AS c FROM modelling),
rows_used AS (
  SELECT m.IDpol, m.pure_premium_capped_1MIL AS y, flat.c AS b, p.annual_premium AS p
  FROM modelling m JOIN inforce_premiums p ON m.IDpol = p.IDpol CROSS JOIN flat
  WHERE m.pure_premium_capped_1MIL IS NOT NULL AND flat.c IS NOT NULL AND p.annual_premium IS NOT NULL),
curve AS (
  SELECT row_number() OVER w AS point, IDpol, y, b, p, CASE WHEN b = 0 THEN NULL ELSE p / b END AS r,
    sum(b) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(b) OVER () AS p_dist,
    CASE WHEN sum(y) OVER () = 0 THEN NULL
         ELSE sum(y) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(y) OVER () END AS l_dist
  FROM rows_used
  WINDOW w AS (ORDER BY CASE WHEN b = 0 THEN 1 ELSE 0 END, coalesce(p / nullif(b, 0), 0), IDpol))
SELECT CAST(0 AS BIGINT) AS point, CAST(NULL AS BIGINT) AS IDpol, 0.0 AS y, 0.0 AS b, 0.0 AS p, 0.0 AS r,
  0.0 AS p_dist, 0.0 AS l_dist
UNION ALL
SELECT CAST(point AS BIGINT), IDpol, y, b, p, r, p_dist, l_dist FROM curve
