-- Pure premium by Area with each claim capped at 1,000,000 before summing, and its standard error.
WITH {modelling}
SELECT coalesce(Area, 'NA') AS Area,
  sum(Exposure) AS exposure,
  CAST(sum(ClaimNb) AS BIGINT) AS claims,
  sum(ClaimAmount_capped_1MIL) AS loss,
  CASE WHEN sum(Exposure) = 0 THEN 0 ELSE sum(ClaimAmount_capped_1MIL) / sum(Exposure) END AS pure_premium,
  CASE WHEN count(CASE WHEN Exposure <> 0 THEN 1 END) = 0 THEN 0
       ELSE stddev_samp(CASE WHEN Exposure <> 0 THEN ClaimAmount_capped_1MIL / Exposure END)
            / sqrt(count(CASE WHEN Exposure <> 0 THEN 1 END)) END AS se
FROM modelling
GROUP BY 1
