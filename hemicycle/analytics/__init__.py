"""Silver-layer analytics, one module per subject area. Each analysis takes a ``Silver`` and returns a DataFrame."""
