"""Jobs for the landing zone, the object store where partners upload transaction corrections.

When `store` is given, jobs read from that directory or bucket. Otherwise they read the warehouse's
`landing_files` table, which holds the same objects as rows.
"""
