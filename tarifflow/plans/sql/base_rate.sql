-- Exposure-weighted mean of the uncapped and capped pure premium, and its log.
WITH {modelling},
sums AS (
  SELECT coalesce(sum(coalesce(Exposure, 0)), 0) AS w,
    coalesce(sum(coalesce(Exposure, 0) * coalesce(pure_premium_uncapped, 0)), 0) AS wy_uncapped,
    coalesce(sum(coalesce(Exposure, 0) * coalesce(pure_premium_capped_1MIL, 0)), 0) AS wy_capped
  FROM modelling)
SELECT 'pure_premium_uncapped' AS target, wy_uncapped / greatest(w, 1e-12) AS base,
  ln(wy_uncapped / greatest(w, 1e-12) + 1e-12) AS log_base FROM sums
UNION ALL
SELECT 'pure_premium_capped_1MIL', wy_capped / greatest(w, 1e-12),
  ln(wy_capped / greatest(w, 1e-12) + 1e-12) FROM sums
