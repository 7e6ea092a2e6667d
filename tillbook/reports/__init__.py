"""Business and audit reports over raw or cleaned orders."""
