"""NumPy routines that run inside Spark tasks, on one daily series or one Arrow batch at a time."""
