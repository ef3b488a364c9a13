"""Jobs that read, transform and write: extract, transform, load, refresh."""
