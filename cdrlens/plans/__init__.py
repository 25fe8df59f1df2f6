"""Whole jobs: the gated batch run, output verification and the job functions over landed tables."""
