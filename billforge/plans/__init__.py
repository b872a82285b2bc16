"""Plans: the billing month as a chain of stages, its storage and its jobs."""
