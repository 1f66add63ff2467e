"""Batch entry points that take paths. Jobs that write a result read it back and return it.

Jobs that write an output directory fail if it already exists, unless ``replace`` is set. Jobs that
maintain a store are safe to rerun after any interruption.
"""
