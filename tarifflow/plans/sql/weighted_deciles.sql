-- Ten buckets of about equal exposure along the in-force premium, ties by IDpol.
WITH {modelling},
priced AS (
  SELECT m.IDpol, p.annual_premium AS score, m.Exposure AS w
  FROM modelling m JOIN inforce_premiums p ON m.IDpol = p.IDpol
  WHERE m.Exposure > 0 AND p.annual_premium IS NOT NULL),
running AS (
  SELECT IDpol, sum(w) OVER (ORDER BY score, IDpol ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(w) OVER () AS total
  FROM priced)
SELECT IDpol, CAST(least(greatest(ceil(10 * cw / total), 1), 10) AS INTEGER) AS decile
FROM running
