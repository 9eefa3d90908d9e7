"""Multi-step jobs that read, write and track tables."""
