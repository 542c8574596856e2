-- Per cap: claims above it, loss kept under it, excess above it and its share of all loss.
WITH caps(cap_label, cap) AS (VALUES ('1', 1.0), ('10K', 10000.0), ('25K', 25000.0), ('50K', 50000.0), ('100K', 100000.0), ('200K', 200000.0), ('300K', 300000.0), ('400K', 400000.0), ('500K', 500000.0), ('600K', 600000.0), ('700K', 700000.0), ('800K', 800000.0), ('900K', 900000.0), ('1MIL', 1000000.0), ('2MIL', 2000000.0)),
known AS (SELECT ClaimAmount AS a FROM claims
          WHERE ClaimAmount IS NOT NULL AND IDpol IN (SELECT IDpol FROM policies)),
total AS (SELECT coalesce(sum(a), 0) AS total_loss FROM known)
SELECT cap_label, cap,
  CAST(count(CASE WHEN a > cap THEN 1 END) AS BIGINT) AS claims_over_cap,
  coalesce(sum(least(a, cap)), 0) AS capped_loss,
  coalesce(sum(greatest(a - cap, 0)), 0) AS excess_loss,
  any_value(total_loss) AS total_loss,
  CASE WHEN any_value(total_loss) = 0 THEN NULL
       ELSE coalesce(sum(greatest(a - cap, 0)), 0) / any_value(total_loss) END AS excess_share
FROM caps CROSS JOIN total LEFT JOIN known ON true
GROUP BY cap_label, cap
