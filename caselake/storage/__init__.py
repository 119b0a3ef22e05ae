"""Storage layer: the landing lake, warehouse tables and scratch space."""
