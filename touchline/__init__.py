"""Touchline: a soccer data warehouse on Spark that turns landed API responses into a validated star schema."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
