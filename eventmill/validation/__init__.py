"""End-to-end deployment validation: run results, reports and history."""
