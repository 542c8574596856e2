-- Claims above 1,000,000 on known policies with the policy's exposure and uncapped pure premium.
WITH {modelling}
SELECT c.IDpol, c.ClaimAmount, c.loaded_at, c.ClaimAmount - 1000000 AS excess,
  m.Exposure, m.pure_premium_uncapped
FROM claims c JOIN modelling m ON c.IDpol = m.IDpol
WHERE c.ClaimAmount > 1000000
