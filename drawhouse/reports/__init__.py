"""Reports on the star schema. Each takes a ``Star``, so it runs on a warehouse or on raw feeds."""
