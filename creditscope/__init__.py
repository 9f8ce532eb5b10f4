"""creditscope: consumer-loan portfolio analytics on Apache Spark.

The package turns raw loan-servicing deliveries (monthly loan snapshots,
repayment transactions, a borrower dimension and its change feed) into a
loan-level ledger, cohort and risk marts, what-if reports, behavioural
customer profiles and k-means customer segments.  Every operator is a plain
function from DataFrames to a DataFrame so that Catalyst sees one plan.

Layout:
    functions/   Column expressions (business rules, parsing, keys, ratios)
    sources/     Raw readers, CSV import/export, table writers
    operators/   DataFrame -> DataFrame steps (staging, ledger, marts, ...)
    plans/       End-to-end jobs over a folder of raw tables
    streaming/   Structured Streaming versions of the running totals
"""

__version__ = "0.1.0"
