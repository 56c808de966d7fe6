"""Cleansing and quality checks for change-data-capture streams, on Spark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
