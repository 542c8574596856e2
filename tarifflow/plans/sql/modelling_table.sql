-- The modelling table: distinct policies, per-claim capped losses summed per policy,
-- frequency, severities and pure premiums (a zero denominator gives 0).
distinct_policies AS (SELECT DISTINCT IDpol, ClaimNb, Exposure, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Area, Density, Region FROM policies),
claim_sums AS (
  SELECT IDpol,
  coalesce(sum(ClaimAmount), 0) AS ClaimAmount,
  coalesce(sum(CASE WHEN ClaimAmount > 1 THEN 1.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_1,
  coalesce(sum(CASE WHEN ClaimAmount > 10000 THEN 10000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_10K,
  coalesce(sum(CASE WHEN ClaimAmount > 25000 THEN 25000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_25K,
  coalesce(sum(CASE WHEN ClaimAmount > 50000 THEN 50000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_50K,
  coalesce(sum(CASE WHEN ClaimAmount > 100000 THEN 100000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_100K,
  coalesce(sum(CASE WHEN ClaimAmount > 200000 THEN 200000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_200K,
  coalesce(sum(CASE WHEN ClaimAmount > 300000 THEN 300000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_300K,
  coalesce(sum(CASE WHEN ClaimAmount > 400000 THEN 400000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_400K,
  coalesce(sum(CASE WHEN ClaimAmount > 500000 THEN 500000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_500K,
  coalesce(sum(CASE WHEN ClaimAmount > 600000 THEN 600000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_600K,
  coalesce(sum(CASE WHEN ClaimAmount > 700000 THEN 700000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_700K,
  coalesce(sum(CASE WHEN ClaimAmount > 800000 THEN 800000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_800K,
  coalesce(sum(CASE WHEN ClaimAmount > 900000 THEN 900000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_900K,
  coalesce(sum(CASE WHEN ClaimAmount > 1000000 THEN 1000000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_1MIL,
  coalesce(sum(CASE WHEN ClaimAmount > 2000000 THEN 2000000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_2MIL
  FROM claims GROUP BY IDpol),
with_losses AS (
  SELECT p.*,
  coalesce(c.ClaimAmount, 0) AS ClaimAmount,
  coalesce(c.ClaimAmount_capped_1, 0) AS ClaimAmount_capped_1,
  coalesce(c.ClaimAmount_capped_10K, 0) AS ClaimAmount_capped_10K,
  coalesce(c.ClaimAmount_capped_25K, 0) AS ClaimAmount_capped_25K,
  coalesce(c.ClaimAmount_capped_50K, 0) AS ClaimAmount_capped_50K,
  coalesce(c.ClaimAmount_capped_100K, 0) AS ClaimAmount_capped_100K,
  coalesce(c.ClaimAmount_capped_200K, 0) AS ClaimAmount_capped_200K,
  coalesce(c.ClaimAmount_capped_300K, 0) AS ClaimAmount_capped_300K,
  coalesce(c.ClaimAmount_capped_400K, 0) AS ClaimAmount_capped_400K,
  coalesce(c.ClaimAmount_capped_500K, 0) AS ClaimAmount_capped_500K,
  coalesce(c.ClaimAmount_capped_600K, 0) AS ClaimAmount_capped_600K,
  coalesce(c.ClaimAmount_capped_700K, 0) AS ClaimAmount_capped_700K,
  coalesce(c.ClaimAmount_capped_800K, 0) AS ClaimAmount_capped_800K,
  coalesce(c.ClaimAmount_capped_900K, 0) AS ClaimAmount_capped_900K,
  coalesce(c.ClaimAmount_capped_1MIL, 0) AS ClaimAmount_capped_1MIL,
  coalesce(c.ClaimAmount_capped_2MIL, 0) AS ClaimAmount_capped_2MIL
  FROM distinct_policies p LEFT JOIN claim_sums c ON p.IDpol = c.IDpol),
modelling AS (
  SELECT *,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimNb / Exposure END AS frequency,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount / ClaimNb END AS severity_uncapped,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_1 / ClaimNb END AS severity_capped_1,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_10K / ClaimNb END AS severity_capped_10K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_25K / ClaimNb END AS severity_capped_25K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_50K / ClaimNb END AS severity_capped_50K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_100K / ClaimNb END AS severity_capped_100K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_200K / ClaimNb END AS severity_capped_200K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_300K / ClaimNb END AS severity_capped_300K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_400K / ClaimNb END AS severity_capped_400K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_500K / ClaimNb END AS severity_capped_500K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_600K / ClaimNb END AS severity_capped_600K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_700K / ClaimNb END AS severity_capped_700K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_800K / ClaimNb END AS severity_capped_800K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_900K / ClaimNb END AS severity_capped_900K,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_1MIL / ClaimNb END AS severity_capped_1MIL,
  CASE WHEN ClaimNb = 0 THEN 0 ELSE ClaimAmount_capped_2MIL / ClaimNb END AS severity_capped_2MIL,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount / Exposure END AS pure_premium_uncapped,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_1 / Exposure END AS pure_premium_capped_1,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_10K / Exposure END AS pure_premium_capped_10K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_25K / Exposure END AS pure_premium_capped_25K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_50K / Exposure END AS pure_premium_capped_50K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_100K / Exposure END AS pure_premium_capped_100K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_200K / Exposure END AS pure_premium_capped_200K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_300K / Exposure END AS pure_premium_capped_300K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_400K / Exposure END AS pure_premium_capped_400K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_500K / Exposure END AS pure_premium_capped_500K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_600K / Exposure END AS pure_premium_capped_600K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_700K / Exposure END AS pure_premium_capped_700K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_800K / Exposure END AS pure_premium_capped_800K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_900K / Exposure END AS pure_premium_capped_900K,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_1MIL / Exposure END AS pure_premium_capped_1MIL,
  CASE WHEN Exposure = 0 THEN 0 ELSE ClaimAmount_capped_2MIL / Exposure END AS pure_premium_capped_2MIL
  FROM with_losses)
