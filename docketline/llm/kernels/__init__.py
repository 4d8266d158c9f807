"""Array routines that run inside tasks, on one bounded chunk of rows at a time."""
