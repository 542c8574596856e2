-- Exposure-weighted lift table of the in-force premium against capped pure premium.
WITH {modelling},
priced AS (
  SELECT m.IDpol, m.Exposure AS e, m.pure_premium_capped_1MIL AS ya, p.annual_premium AS yp
  FROM modelling m JOIN inforce_premiums p ON m.IDpol = p.IDpol
  WHERE m.Exposure > 0 AND p.annual_premium IS NOT NULL),
running AS (
  SELECT *, sum(e) OVER (ORDER BY yp, IDpol ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(e) OVER () AS total
  FROM priced),
by_decile AS (
  SELECT CAST(least(greatest(ceil(10 * cw / total), 1), 10) AS INTEGER) AS decile,
    sum(e) AS exposure, sum(ya * e) AS actual_loss, sum(yp * e) AS pred_loss
  FROM running GROUP BY 1),
portfolio AS (
  SELECT sum(actual_loss) / sum(exposure) AS port_a, sum(pred_loss) / sum(exposure) AS port_p FROM by_decile)
SELECT decile, exposure, actual_loss, pred_loss, actual_loss / exposure AS actual_pp,
  pred_loss / exposure AS pred_pp,
  CASE WHEN port_a = 0 THEN NULL ELSE actual_loss / exposure / port_a END AS actual_lift,
  CASE WHEN port_p = 0 THEN NULL ELSE pred_loss / exposure / port_p END AS pred_lift
FROM by_decile CROSS JOIN portfolio
