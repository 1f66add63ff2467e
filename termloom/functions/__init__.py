"""Column expressions. All except those in ``kernels`` use only built-in Spark functions."""
