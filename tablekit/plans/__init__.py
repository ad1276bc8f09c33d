"""Jobs over the payments service's landed tables, each a function of (spark, folder)."""
