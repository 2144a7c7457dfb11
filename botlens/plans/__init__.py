"""Jobs: each reads the raw tables from a folder and returns one result."""
