"""Read-only reports on cards and their populations."""
