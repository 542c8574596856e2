-- Pure premium by Region under every cap and uncapped; NULL Region as level 'NA', ranked last.
WITH {modelling},
per_level AS (
  SELECT 'uncapped' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '1' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_1) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_1 / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '10K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_10K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_10K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '25K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_25K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_25K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '50K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_50K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_50K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '100K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_100K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_100K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '200K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_200K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_200K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '300K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_300K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_300K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '400K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_400K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_400K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '500K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_500K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_500K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '600K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_600K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_600K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '700K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_700K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_700K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '800K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_800K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_800K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '900K' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_900K) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_900K / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '1MIL' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_1MIL) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_1MIL / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3
  UNION ALL
  SELECT '2MIL' AS cap_label, coalesce(Region, 'NA') AS level, Region IS NULL AS is_na,
    sum(Exposure) AS exposure, sum(ClaimAmount_capped_2MIL) AS loss,
    stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_2MIL / Exposure END) AS sd,
    count(CASE WHEN Exposure <> 0 THEN 1 END) AS cnt
  FROM modelling GROUP BY 2, 3)
SELECT cap_label, level,
  CAST(row_number() OVER (PARTITION BY cap_label ORDER BY is_na, level) - 1 AS INTEGER) AS rank,
  exposure, loss,
  CASE WHEN exposure = 0 THEN 0 ELSE loss / exposure END AS metric,
  CASE WHEN cnt = 0 THEN 0 ELSE sd / sqrt(cnt) END AS se,
  CASE WHEN sum(exposure) OVER (PARTITION BY cap_label) = 0 THEN 0
       ELSE sum(loss) OVER (PARTITION BY cap_label) / sum(exposure) OVER (PARTITION BY cap_label) END AS portfolio_metric
FROM per_level
