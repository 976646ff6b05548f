"""The two pipelines built from the generic operators: music plays and traveller arrivals."""
