-- The ten policies with the highest uncapped pure premium, ties by smaller IDpol.
WITH {modelling}
SELECT CAST(row_number() OVER (ORDER BY pure_premium_uncapped DESC, IDpol) AS INTEGER) AS rank,
  IDpol, Exposure, ClaimNb, ClaimAmount, pure_premium_uncapped, pure_premium_capped_1MIL
FROM modelling
ORDER BY pure_premium_uncapped DESC, IDpol
LIMIT 10
