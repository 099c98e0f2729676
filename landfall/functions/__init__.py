"""Column-level helpers, all built from Spark's own expressions so they stay in codegen."""
