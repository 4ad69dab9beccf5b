"""Column helpers and session-registered functions."""
