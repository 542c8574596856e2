-- Final per-policy claim totals once every claim row has arrived, known policy or not.
SELECT IDpol,
  CAST(count(*) AS BIGINT) AS claim_rows,
  coalesce(sum(ClaimAmount), 0) AS ClaimAmount,
  coalesce(sum(CASE WHEN ClaimAmount > 1 THEN 1.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_1,
  coalesce(sum(CASE WHEN ClaimAmount > 10000 THEN 10000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_10K,
  coalesce(sum(CASE WHEN ClaimAmount > 25000 THEN 25000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_25K,
  coalesce(sum(CASE WHEN ClaimAmount > 50000 THEN 50000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_50K,
  coalesce(sum(CASE WHEN ClaimAmount > 100000 THEN 100000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_100K,
  coalesce(sum(CASE WHEN ClaimAmount > 200000 THEN 200000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_200K,
  coalesce(sum(CASE WHEN ClaimAmount > 300000 THEN 300000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_300K,
  coalesce(sum(CASE WHEN ClaimAmount > 400000 THEN 400000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_400K,
  coalesce(sum(CASE WHEN ClaimAmount > 500000 THEN 500000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_500K,
  coalesce(sum(CASE WHEN ClaimAmount > 600000 THEN 600000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_600K,
  coalesce(sum(CASE WHEN ClaimAmount > 700000 THEN 700000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_700K,
  coalesce(sum(CASE WHEN ClaimAmount > 800000 THEN 800000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_800K,
  coalesce(sum(CASE WHEN ClaimAmount > 900000 THEN 900000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_900K,
  coalesce(sum(CASE WHEN ClaimAmount > 1000000 THEN 1000000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_1MIL,
  coalesce(sum(CASE WHEN ClaimAmount > 2000000 THEN 2000000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_2MIL,
  max(loaded_at) AS last_loaded_at
FROM claims GROUP BY IDpol
