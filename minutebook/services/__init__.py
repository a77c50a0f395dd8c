"""API clients that send requests from Spark tasks through a caller-supplied transport."""
