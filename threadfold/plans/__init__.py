"""Jobs over an export folder: one function per query, taking (spark, root)."""
