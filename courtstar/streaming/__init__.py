"""Structured Streaming jobs that load match results incrementally.

Results can arrive arbitrarily late, so no job uses a watermark or depends on row order or batch
boundaries. Running aggregates are kept in Spark's state store. Per-match state is kept in
Parquet tables instead, where hot keys can be split and old rows add no overhead until they are
read.
"""
