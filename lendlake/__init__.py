"""Loan-portfolio analytics on Spark: ingest raw application and repayment
history into date-partitioned Parquet layers, validate and refine applicants,
publish marketing, risk and portfolio-health marts, and serve reports, pages
and a default-risk model on top."""
