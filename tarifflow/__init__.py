"""tarifflow: motor insurance pricing analytics as Spark DataFrame jobs.

The package turns a policy table and a claim table into a modelling table
(per-claim large-loss caps, per-policy totals, frequency, severity and pure
premium), profiles it, draws a frequency-balanced train/test split, fits
least-squares, Tweedie GLM and Tweedie boosted-tree models, and compares them
with exposure-weighted lift tables, ordered Lorenz curves and Gini indices.

Layout:

- ``sources``: readers for the portfolio tables and table writers.
- ``functions``: column expressions shared by operators (caps, guarded
  ratios, text-to-number parsing, seeded hashes, distribution functions).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over arriving claims and quotes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
