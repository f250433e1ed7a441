"""Column expressions, and array routines that tasks apply to each partition."""
