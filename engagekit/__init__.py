"""engagekit: customer-engagement analytics for healthcare professionals on Spark.

The package turns five activity feeds about healthcare professionals (HCPs) --
a roster, weekly sales, email status events, sales-rep calls and key-opinion-
leader (KOL) event attendance -- into per-HCP features, scores and personas.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the scan
and plan partial aggregation before each shuffle.

Layout:
  sources    declared schemas, CSV/Parquet readers and writers, landed-line parsing
  functions  reusable Column expressions (title case, guarded ratios, score maps)
  operators  per-feed transforms: roster, emails, sales, calls, KOL, scoring, audits
  plans      end-to-end jobs: feature table, persona table, backfill, incremental
  streaming  Structured Streaming versions of the running audits and totals
"""

from engagekit.config import Cond, PersonaConfig, PersonaRule

__all__ = ["Cond", "PersonaConfig", "PersonaRule"]
