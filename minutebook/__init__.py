"""Usage metering, billing and reporting for a firm that runs automations for its clients."""

__version__ = "0.1.0"
