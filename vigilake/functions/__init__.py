"""Row-level column expressions and projections."""
