"""Generic DataFrame-to-DataFrame operators with no employee-specific logic."""
