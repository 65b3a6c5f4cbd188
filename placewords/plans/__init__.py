"""Batch jobs that compose operators and manage their outputs and stores."""
