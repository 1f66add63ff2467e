"""NumPy routines that tasks run on a few megabytes of rows at a time."""
