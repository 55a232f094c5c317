"""Distributed sparse matrices and their task-local blocks."""
