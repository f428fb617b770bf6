"""Generic DataFrame operators with no card or member business logic."""
