"""Traveller arrivals pipeline: raw records and lookups → cleaned Parquet → arrivals star → checks."""
