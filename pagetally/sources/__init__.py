"""Log and table sources."""
