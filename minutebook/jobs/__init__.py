"""Jobs that compose operators and write their output tables."""
