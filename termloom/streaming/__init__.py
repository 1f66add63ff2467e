"""Streaming entry points that incrementally update a store as files arrive."""
