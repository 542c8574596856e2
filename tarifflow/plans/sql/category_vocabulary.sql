-- Sorted distinct levels per categorical factor, '__MISSING__' last where the factor is ever missing.
  SELECT 'Area' AS feature, Area AS level,
    CAST(row_number() OVER (ORDER BY Area) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT Area FROM policies WHERE Area IS NOT NULL)
  UNION ALL
  SELECT 'Area', '__MISSING__', CAST(count(DISTINCT Area) AS INTEGER) FROM policies HAVING count(*) > count(Area)
  UNION ALL
  SELECT 'VehBrand' AS feature, VehBrand AS level,
    CAST(row_number() OVER (ORDER BY VehBrand) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT VehBrand FROM policies WHERE VehBrand IS NOT NULL)
  UNION ALL
  SELECT 'VehBrand', '__MISSING__', CAST(count(DISTINCT VehBrand) AS INTEGER) FROM policies HAVING count(*) > count(VehBrand)
  UNION ALL
  SELECT 'VehGas' AS feature, VehGas AS level,
    CAST(row_number() OVER (ORDER BY VehGas) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT VehGas FROM policies WHERE VehGas IS NOT NULL)
  UNION ALL
  SELECT 'VehGas', '__MISSING__', CAST(count(DISTINCT VehGas) AS INTEGER) FROM policies HAVING count(*) > count(VehGas)
  UNION ALL
  SELECT 'Region' AS feature, Region AS level,
    CAST(row_number() OVER (ORDER BY Region) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT Region FROM policies WHERE Region IS NOT NULL)
  UNION ALL
  SELECT 'Region', '__MISSING__', CAST(count(DISTINCT Region) AS INTEGER) FROM policies HAVING count(*) > count(Region)
