"""Reports on members, branches, cards and cities, computed from the staging tables."""
