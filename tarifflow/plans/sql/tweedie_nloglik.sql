-- Exposure-weighted Tweedie loss of the in-force premium at three variance powers.
WITH {modelling},
rows_used AS (
  SELECT m.pure_premium_capped_1MIL AS y, p.annual_premium AS mu, m.Exposure AS w
  FROM modelling m JOIN inforce_premiums p ON m.IDpol = p.IDpol
  WHERE p.annual_premium > 0),
powers(power) AS (VALUES (1.2), (1.5), (1.85))
SELECT CAST(power AS DOUBLE) AS power, CAST(count(y) AS BIGINT) AS rows,
  CASE WHEN sum(w) = 0 THEN NULL ELSE
    sum(w * (-y * pow(mu, 1 - power) / (1 - power) + pow(mu, 2 - power) / (2 - power))) / sum(w) END AS loss
FROM powers LEFT JOIN rows_used ON true
GROUP BY power
