"""Batch jobs that read the warehouse, apply operators and order their writes so that reruns are safe."""
