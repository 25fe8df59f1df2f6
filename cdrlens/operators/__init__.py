"""DataFrame-to-DataFrame building blocks: records, reports, checks, events, windows."""
