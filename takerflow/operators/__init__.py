"""DataFrame-to-DataFrame operators: validation, dedup, bars, store views, serving, listings."""
