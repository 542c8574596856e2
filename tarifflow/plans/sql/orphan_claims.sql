-- Claim rows whose policy does not exist, repeats kept.
SELECT c.IDpol, c.ClaimAmount, c.loaded_at
FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.IDpol = c.IDpol)
