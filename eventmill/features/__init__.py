"""ML features: the serving snapshot, point-in-time retrieval and feature audits."""
