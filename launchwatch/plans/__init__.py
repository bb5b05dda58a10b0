"""Batch jobs. Each reads from a ``TableStore``, applies transformation steps and commits the updated tables."""
