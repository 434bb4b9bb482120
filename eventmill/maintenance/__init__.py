"""Table maintenance: compaction, clustering, retention and file log analysis."""
