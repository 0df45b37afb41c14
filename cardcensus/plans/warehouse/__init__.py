"""Jobs that create, load, migrate and prune the warehouse."""
