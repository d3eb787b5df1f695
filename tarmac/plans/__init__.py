"""Jobs and named reports composed from operators and sources."""
