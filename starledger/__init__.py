"""Load, store and analyse product reviews with Apache Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
