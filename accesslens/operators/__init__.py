"""DataFrame-to-DataFrame transformations; usable with ``df.transform``."""
