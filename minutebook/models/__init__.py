"""Models for classifying pull requests by app and forecasting monthly usage."""
