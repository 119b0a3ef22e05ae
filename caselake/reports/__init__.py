"""Reports for the support organisation, built on the latest state of each complaint."""
