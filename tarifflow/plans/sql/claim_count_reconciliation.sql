-- Policies whose counted claims differ from their claim rows.
WITH pol AS (SELECT DISTINCT IDpol, ClaimNb, Exposure FROM policies),
rows_per_policy AS (SELECT IDpol, count(*) AS n FROM claims GROUP BY IDpol)
SELECT p.IDpol, p.ClaimNb,
  CAST(coalesce(r.n, 0) AS BIGINT) AS claim_rows,
  CAST(coalesce(r.n, 0) - p.ClaimNb AS BIGINT) AS difference,
  p.Exposure = 0 AS has_zero_exposure
FROM pol p LEFT JOIN rows_per_policy r ON p.IDpol = r.IDpol
WHERE coalesce(r.n, 0) <> p.ClaimNb
