-- Quote requests as model features: missing codes bucketed, numbers parsed from text or 0.
WITH q AS (SELECT DISTINCT * FROM quotes)
SELECT quote_id,
  coalesce(VehBrand, '__MISSING__') AS VehBrand,
  coalesce(VehGas, '__MISSING__') AS VehGas,
  coalesce(Area, '__MISSING__') AS Area,
  coalesce(Region, '__MISSING__') AS Region,
  CASE WHEN regexp_full_match(VehPower, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(VehPower) AS DOUBLE) ELSE 0 END AS VehPower,
  CASE WHEN regexp_full_match(VehAge, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(VehAge) AS DOUBLE) ELSE 0 END AS VehAge,
  CASE WHEN regexp_full_match(DrivAge, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(DrivAge) AS DOUBLE) ELSE 0 END AS DrivAge,
  CASE WHEN regexp_full_match(BonusMalus, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(BonusMalus) AS DOUBLE) ELSE 0 END AS BonusMalus,
  CASE WHEN regexp_full_match(Density, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(Density) AS DOUBLE) ELSE 0 END AS Density,
  CASE WHEN Exposure IS NULL OR isnan(Exposure) THEN 0 ELSE Exposure END AS weight
FROM q
