"""The silver layer: flat, typed tables with one row per record key."""
