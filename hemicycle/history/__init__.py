"""Change tracking: incremental loads, the SCD Type 2 member dimension, and point-in-time joins."""
