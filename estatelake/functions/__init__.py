"""Column functions of the listing domain: labels, JSON fields, times, features and formats."""
