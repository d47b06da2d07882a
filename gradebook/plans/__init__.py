"""Jobs: each reads a snapshot folder and returns or writes a result."""
