"""Identity resolution: linking customer IDs that belong to the same person."""
