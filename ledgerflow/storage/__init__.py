"""Outputs and intermediate results on shared storage."""
