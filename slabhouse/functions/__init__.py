"""Column expressions for timestamps, numbers, German locale formats, JSON and text."""
