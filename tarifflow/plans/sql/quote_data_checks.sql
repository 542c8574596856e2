-- Per quote field: missing values, text that is not a decimal number, codes the book never uses.
  SELECT 'VehPower' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(VehPower) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE VehPower IS NOT NULL AND NOT regexp_full_match(VehPower, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')) AS BIGINT) AS bad_numbers,
    CAST(NULL AS BIGINT) AS unknown_codes
  FROM quotes
  UNION ALL
  SELECT 'VehAge' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(VehAge) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE VehAge IS NOT NULL AND NOT regexp_full_match(VehAge, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')) AS BIGINT) AS bad_numbers,
    CAST(NULL AS BIGINT) AS unknown_codes
  FROM quotes
  UNION ALL
  SELECT 'DrivAge' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DrivAge) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE DrivAge IS NOT NULL AND NOT regexp_full_match(DrivAge, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')) AS BIGINT) AS bad_numbers,
    CAST(NULL AS BIGINT) AS unknown_codes
  FROM quotes
  UNION ALL
  SELECT 'BonusMalus' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(BonusMalus) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE BonusMalus IS NOT NULL AND NOT regexp_full_match(BonusMalus, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')) AS BIGINT) AS bad_numbers,
    CAST(NULL AS BIGINT) AS unknown_codes
  FROM quotes
  UNION ALL
  SELECT 'Density' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(Density) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE Density IS NOT NULL AND NOT regexp_full_match(Density, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')) AS BIGINT) AS bad_numbers,
    CAST(NULL AS BIGINT) AS unknown_codes
  FROM quotes
  UNION ALL
  SELECT 'VehBrand', CAST(count(*) AS BIGINT), CAST(count(*) - count(VehBrand) AS BIGINT), CAST(NULL AS BIGINT),
    CAST(count(*) FILTER (WHERE VehBrand IS NOT NULL AND VehBrand NOT IN (SELECT VehBrand FROM policies WHERE VehBrand IS NOT NULL)) AS BIGINT)
  FROM quotes
  UNION ALL
  SELECT 'VehGas', CAST(count(*) AS BIGINT), CAST(count(*) - count(VehGas) AS BIGINT), CAST(NULL AS BIGINT),
    CAST(count(*) FILTER (WHERE VehGas IS NOT NULL AND VehGas NOT IN (SELECT VehGas FROM policies WHERE VehGas IS NOT NULL)) AS BIGINT)
  FROM quotes
  UNION ALL
  SELECT 'Area', CAST(count(*) AS BIGINT), CAST(count(*) - count(Area) AS BIGINT), CAST(NULL AS BIGINT),
    CAST(count(*) FILTER (WHERE Area IS NOT NULL AND Area NOT IN (SELECT Area FROM policies WHERE Area IS NOT NULL)) AS BIGINT)
  FROM quotes
  UNION ALL
  SELECT 'Region', CAST(count(*) AS BIGINT), CAST(count(*) - count(Region) AS BIGINT), CAST(NULL AS BIGINT),
    CAST(count(*) FILTER (WHERE Region IS NOT NULL AND Region NOT IN (SELECT Region FROM policies WHERE Region IS NOT NULL)) AS BIGINT)
  FROM quotes
