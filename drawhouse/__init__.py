"""A Spark warehouse for the logins, registrations and purchases of an online lottery seller."""

__version__ = "0.1.0"
