-- Pearson correlation of each ordered pair of numeric factors over complete pairs, one value per policy.
WITH p AS (SELECT DISTINCT * FROM policies)
  SELECT 'VehPower' AS col_a, 'VehPower' AS col_b,
    CASE WHEN regr_count(VehPower, VehPower) >= 2 AND regr_sxx(VehPower, VehPower) * regr_syy(VehPower, VehPower) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehPower, VehPower) / sqrt(regr_sxx(VehPower, VehPower) * regr_syy(VehPower, VehPower)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehPower' AS col_a, 'VehAge' AS col_b,
    CASE WHEN regr_count(VehAge, VehPower) >= 2 AND regr_sxx(VehAge, VehPower) * regr_syy(VehAge, VehPower) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehAge, VehPower) / sqrt(regr_sxx(VehAge, VehPower) * regr_syy(VehAge, VehPower)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehPower' AS col_a, 'DrivAge' AS col_b,
    CASE WHEN regr_count(DrivAge, VehPower) >= 2 AND regr_sxx(DrivAge, VehPower) * regr_syy(DrivAge, VehPower) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(DrivAge, VehPower) / sqrt(regr_sxx(DrivAge, VehPower) * regr_syy(DrivAge, VehPower)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehPower' AS col_a, 'BonusMalus' AS col_b,
    CASE WHEN regr_count(BonusMalus, VehPower) >= 2 AND regr_sxx(BonusMalus, VehPower) * regr_syy(BonusMalus, VehPower) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(BonusMalus, VehPower) / sqrt(regr_sxx(BonusMalus, VehPower) * regr_syy(BonusMalus, VehPower)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehPower' AS col_a, 'Density' AS col_b,
    CASE WHEN regr_count(Density, VehPower) >= 2 AND regr_sxx(Density, VehPower) * regr_syy(Density, VehPower) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(Density, VehPower) / sqrt(regr_sxx(Density, VehPower) * regr_syy(Density, VehPower)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehAge' AS col_a, 'VehPower' AS col_b,
    CASE WHEN regr_count(VehPower, VehAge) >= 2 AND regr_sxx(VehPower, VehAge) * regr_syy(VehPower, VehAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehPower, VehAge) / sqrt(regr_sxx(VehPower, VehAge) * regr_syy(VehPower, VehAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehAge' AS col_a, 'VehAge' AS col_b,
    CASE WHEN regr_count(VehAge, VehAge) >= 2 AND regr_sxx(VehAge, VehAge) * regr_syy(VehAge, VehAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehAge, VehAge) / sqrt(regr_sxx(VehAge, VehAge) * regr_syy(VehAge, VehAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehAge' AS col_a, 'DrivAge' AS col_b,
    CASE WHEN regr_count(DrivAge, VehAge) >= 2 AND regr_sxx(DrivAge, VehAge) * regr_syy(DrivAge, VehAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(DrivAge, VehAge) / sqrt(regr_sxx(DrivAge, VehAge) * regr_syy(DrivAge, VehAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehAge' AS col_a, 'BonusMalus' AS col_b,
    CASE WHEN regr_count(BonusMalus, VehAge) >= 2 AND regr_sxx(BonusMalus, VehAge) * regr_syy(BonusMalus, VehAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(BonusMalus, VehAge) / sqrt(regr_sxx(BonusMalus, VehAge) * regr_syy(BonusMalus, VehAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'VehAge' AS col_a, 'Density' AS col_b,
    CASE WHEN regr_count(Density, VehAge) >= 2 AND regr_sxx(Density, VehAge) * regr_syy(Density, VehAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(Density, VehAge) / sqrt(regr_sxx(Density, VehAge) * regr_syy(Density, VehAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'DrivAge' AS col_a, 'VehPower' AS col_b,
    CASE WHEN regr_count(VehPower, DrivAge) >= 2 AND regr_sxx(VehPower, DrivAge) * regr_syy(VehPower, DrivAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehPower, DrivAge) / sqrt(regr_sxx(VehPower, DrivAge) * regr_syy(VehPower, DrivAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'DrivAge' AS col_a, 'VehAge' AS col_b,
    CASE WHEN regr_count(VehAge, DrivAge) >= 2 AND regr_sxx(VehAge, DrivAge) * regr_syy(VehAge, DrivAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehAge, DrivAge) / sqrt(regr_sxx(VehAge, DrivAge) * regr_syy(VehAge, DrivAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'DrivAge' AS col_a, 'DrivAge' AS col_b,
    CASE WHEN regr_count(DrivAge, DrivAge) >= 2 AND regr_sxx(DrivAge, DrivAge) * regr_syy(DrivAge, DrivAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(DrivAge, DrivAge) / sqrt(regr_sxx(DrivAge, DrivAge) * regr_syy(DrivAge, DrivAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'DrivAge' AS col_a, 'BonusMalus' AS col_b,
    CASE WHEN regr_count(BonusMalus, DrivAge) >= 2 AND regr_sxx(BonusMalus, DrivAge) * regr_syy(BonusMalus, DrivAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(BonusMalus, DrivAge) / sqrt(regr_sxx(BonusMalus, DrivAge) * regr_syy(BonusMalus, DrivAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'DrivAge' AS col_a, 'Density' AS col_b,
    CASE WHEN regr_count(Density, DrivAge) >= 2 AND regr_sxx(Density, DrivAge) * regr_syy(Density, DrivAge) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(Density, DrivAge) / sqrt(regr_sxx(Density, DrivAge) * regr_syy(Density, DrivAge)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'BonusMalus' AS col_a, 'VehPower' AS col_b,
    CASE WHEN regr_count(VehPower, BonusMalus) >= 2 AND regr_sxx(VehPower, BonusMalus) * regr_syy(VehPower, BonusMalus) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehPower, BonusMalus) / sqrt(regr_sxx(VehPower, BonusMalus) * regr_syy(VehPower, BonusMalus)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'BonusMalus' AS col_a, 'VehAge' AS col_b,
    CASE WHEN regr_count(VehAge, BonusMalus) >= 2 AND regr_sxx(VehAge, BonusMalus) * regr_syy(VehAge, BonusMalus) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehAge, BonusMalus) / sqrt(regr_sxx(VehAge, BonusMalus) * regr_syy(VehAge, BonusMalus)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'BonusMalus' AS col_a, 'DrivAge' AS col_b,
    CASE WHEN regr_count(DrivAge, BonusMalus) >= 2 AND regr_sxx(DrivAge, BonusMalus) * regr_syy(DrivAge, BonusMalus) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(DrivAge, BonusMalus) / sqrt(regr_sxx(DrivAge, BonusMalus) * regr_syy(DrivAge, BonusMalus)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'BonusMalus' AS col_a, 'BonusMalus' AS col_b,
    CASE WHEN regr_count(BonusMalus, BonusMalus) >= 2 AND regr_sxx(BonusMalus, BonusMalus) * regr_syy(BonusMalus, BonusMalus) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(BonusMalus, BonusMalus) / sqrt(regr_sxx(BonusMalus, BonusMalus) * regr_syy(BonusMalus, BonusMalus)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'BonusMalus' AS col_a, 'Density' AS col_b,
    CASE WHEN regr_count(Density, BonusMalus) >= 2 AND regr_sxx(Density, BonusMalus) * regr_syy(Density, BonusMalus) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(Density, BonusMalus) / sqrt(regr_sxx(Density, BonusMalus) * regr_syy(Density, BonusMalus)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'Density' AS col_a, 'VehPower' AS col_b,
    CASE WHEN regr_count(VehPower, Density) >= 2 AND regr_sxx(VehPower, Density) * regr_syy(VehPower, Density) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehPower, Density) / sqrt(regr_sxx(VehPower, Density) * regr_syy(VehPower, Density)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'Density' AS col_a, 'VehAge' AS col_b,
    CASE WHEN regr_count(VehAge, Density) >= 2 AND regr_sxx(VehAge, Density) * regr_syy(VehAge, Density) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(VehAge, Density) / sqrt(regr_sxx(VehAge, Density) * regr_syy(VehAge, Density)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'Density' AS col_a, 'DrivAge' AS col_b,
    CASE WHEN regr_count(DrivAge, Density) >= 2 AND regr_sxx(DrivAge, Density) * regr_syy(DrivAge, Density) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(DrivAge, Density) / sqrt(regr_sxx(DrivAge, Density) * regr_syy(DrivAge, Density)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'Density' AS col_a, 'BonusMalus' AS col_b,
    CASE WHEN regr_count(BonusMalus, Density) >= 2 AND regr_sxx(BonusMalus, Density) * regr_syy(BonusMalus, Density) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(BonusMalus, Density) / sqrt(regr_sxx(BonusMalus, Density) * regr_syy(BonusMalus, Density)))) END AS corr
  FROM p
  UNION ALL
  SELECT 'Density' AS col_a, 'Density' AS col_b,
    CASE WHEN regr_count(Density, Density) >= 2 AND regr_sxx(Density, Density) * regr_syy(Density, Density) > 0
         THEN greatest(-1.0, least(1.0, regr_sxy(Density, Density) / sqrt(regr_sxx(Density, Density) * regr_syy(Density, Density)))) END AS corr
  FROM p
