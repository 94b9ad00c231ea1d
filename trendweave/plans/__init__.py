"""Ready-to-run jobs: each takes (spark, root) where ``root`` holds the input
Parquet tables, applies one operator chain with its standard settings and
returns the result DataFrame (lazy; nothing is collected)."""
