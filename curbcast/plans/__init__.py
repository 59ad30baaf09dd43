"""Batch jobs. Each takes folders and settings, runs operators, and publishes its output."""
