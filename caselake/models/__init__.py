"""The star schema: staging views, dimensions and the complaint fact table."""
