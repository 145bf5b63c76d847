"""Trip data sources: stored tables, CSV export directories, stage files and URLs."""
