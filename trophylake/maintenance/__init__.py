"""Post-load warehouse maintenance jobs: player data erasure, delivery rollback and file compaction."""
