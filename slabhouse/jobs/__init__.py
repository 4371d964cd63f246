"""Scheduled jobs. Each writes to a warehouse and is safe to rerun, even after an interruption at any point."""
