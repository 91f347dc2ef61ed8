"""Spark jobs that turn a county's parcel and property tax files into one validated table."""

__version__ = "0.1.0"
