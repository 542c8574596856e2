-- Quote features with codes mapped onto the policy vocabulary: unseen or missing codes become
-- '__MISSING__' where the book has missing values, else NULL.
WITH q AS (SELECT DISTINCT * FROM quotes),
  known_VehBrand AS (SELECT DISTINCT VehBrand AS level FROM policies WHERE VehBrand IS NOT NULL),
  missing_VehBrand AS (SELECT count(*) FILTER (WHERE VehBrand IS NULL) > 0 AS has_missing FROM policies),
known_VehGas AS (SELECT DISTINCT VehGas AS level FROM policies WHERE VehGas IS NOT NULL),
  missing_VehGas AS (SELECT count(*) FILTER (WHERE VehGas IS NULL) > 0 AS has_missing FROM policies),
known_Area AS (SELECT DISTINCT Area AS level FROM policies WHERE Area IS NOT NULL),
  missing_Area AS (SELECT count(*) FILTER (WHERE Area IS NULL) > 0 AS has_missing FROM policies),
known_Region AS (SELECT DISTINCT Region AS level FROM policies WHERE Region IS NOT NULL),
  missing_Region AS (SELECT count(*) FILTER (WHERE Region IS NULL) > 0 AS has_missing FROM policies)
SELECT quote_id,
  CASE WHEN VehBrand IN (SELECT level FROM known_VehBrand) THEN VehBrand
       WHEN (SELECT has_missing FROM missing_VehBrand) THEN '__MISSING__' END AS VehBrand,
  CASE WHEN VehGas IN (SELECT level FROM known_VehGas) THEN VehGas
       WHEN (SELECT has_missing FROM missing_VehGas) THEN '__MISSING__' END AS VehGas,
  CASE WHEN Area IN (SELECT level FROM known_Area) THEN Area
       WHEN (SELECT has_missing FROM missing_Area) THEN '__MISSING__' END AS Area,
  CASE WHEN Region IN (SELECT level FROM known_Region) THEN Region
       WHEN (SELECT has_missing FROM missing_Region) THEN '__MISSING__' END AS Region,
  CASE WHEN regexp_full_match(VehPower, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(VehPower) AS DOUBLE) ELSE 0 END AS VehPower,
  CASE WHEN regexp_full_match(VehAge, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(VehAge) AS DOUBLE) ELSE 0 END AS VehAge,
  CASE WHEN regexp_full_match(DrivAge, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(DrivAge) AS DOUBLE) ELSE 0 END AS DrivAge,
  CASE WHEN regexp_full_match(BonusMalus, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(BonusMalus) AS DOUBLE) ELSE 0 END AS BonusMalus,
  CASE WHEN regexp_full_match(Density, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN CAST(trim(Density) AS DOUBLE) ELSE 0 END AS Density,
  CASE WHEN Exposure IS NULL OR isnan(Exposure) THEN 0 ELSE Exposure END AS weight
FROM q
