-- Policy records failing each basic check, repeats included.
WITH totals AS (SELECT count(*) AS all_rows, count(DISTINCT IDpol) AS keys FROM policies),
checks AS (
  SELECT 'repeated_record' AS "check", (SELECT all_rows - keys FROM totals) AS records
  UNION ALL SELECT 'zero_exposure', count(*) FILTER (WHERE Exposure = 0) FROM policies
  UNION ALL SELECT 'exposure_over_one', count(*) FILTER (WHERE Exposure > 1) FROM policies
  UNION ALL SELECT 'claims_on_zero_exposure', count(*) FILTER (WHERE Exposure = 0 AND ClaimNb > 0) FROM policies
  UNION ALL SELECT 'null_IDpol', count(*) FILTER (WHERE IDpol IS NULL) FROM policies
  UNION ALL SELECT 'null_ClaimNb', count(*) FILTER (WHERE ClaimNb IS NULL) FROM policies
  UNION ALL SELECT 'null_Exposure', count(*) FILTER (WHERE Exposure IS NULL) FROM policies
  UNION ALL SELECT 'null_VehPower', count(*) FILTER (WHERE VehPower IS NULL) FROM policies
  UNION ALL SELECT 'null_VehAge', count(*) FILTER (WHERE VehAge IS NULL) FROM policies
  UNION ALL SELECT 'null_DrivAge', count(*) FILTER (WHERE DrivAge IS NULL) FROM policies
  UNION ALL SELECT 'null_BonusMalus', count(*) FILTER (WHERE BonusMalus IS NULL) FROM policies
  UNION ALL SELECT 'null_VehBrand', count(*) FILTER (WHERE VehBrand IS NULL) FROM policies
  UNION ALL SELECT 'null_VehGas', count(*) FILTER (WHERE VehGas IS NULL) FROM policies
  UNION ALL SELECT 'null_Area', count(*) FILTER (WHERE Area IS NULL) FROM policies
  UNION ALL SELECT 'null_Density', count(*) FILTER (WHERE Density IS NULL) FROM policies
  UNION ALL SELECT 'null_Region', count(*) FILTER (WHERE Region IS NULL) FROM policies)
SELECT "check", CAST(records AS BIGINT) AS records,
  CAST(records AS DOUBLE) / (SELECT all_rows FROM totals) AS share
FROM checks
