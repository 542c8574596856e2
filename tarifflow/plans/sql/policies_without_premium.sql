-- Policies the in-force tariff does not price, with the reason.
WITH keys AS (SELECT DISTINCT IDpol FROM policies)
SELECT k.IDpol,
  CASE WHEN p.IDpol IS NULL THEN 'no_row'
       WHEN p.annual_premium IS NULL THEN 'null_premium'
       ELSE 'zero_premium' END AS reason
FROM keys k LEFT JOIN inforce_premiums p ON k.IDpol = p.IDpol
WHERE p.IDpol IS NULL OR p.annual_premium IS NULL OR p.annual_premium = 0
