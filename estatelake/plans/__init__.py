"""End-to-end jobs: silver, gold, training, scoring and bulk valuation over a lake layout."""
