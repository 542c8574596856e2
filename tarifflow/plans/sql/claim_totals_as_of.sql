-- Per-policy claim totals counting rows loaded at or before the end of 2024 (UTC).
SELECT IDpol,
  CAST(count(*) AS BIGINT) AS claim_rows,
  coalesce(sum(ClaimAmount), 0) AS ClaimAmount,
  coalesce(sum(CASE WHEN ClaimAmount > 1000000 THEN 1000000.0 ELSE ClaimAmount END), 0) AS ClaimAmount_capped_1MIL
FROM claims
WHERE loaded_at <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
GROUP BY IDpol
