"""Table-level entry points and whole jobs. Each entry point takes a session and
the folder holding the staged tables and returns a lazy DataFrame."""
