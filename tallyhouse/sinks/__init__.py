"""Writers that produce plain Parquet or JSON directories and are safe to rerun after an interruption."""
