"""Scheduled batch jobs. Each takes table locations, writes atomically and is safe to rerun."""
