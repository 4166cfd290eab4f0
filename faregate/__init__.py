"""Load paginated open transit data into keyed tables and analyse it with Apache Spark."""

__version__ = "0.1.0"
