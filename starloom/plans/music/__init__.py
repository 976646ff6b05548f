"""Music listening pipeline: play log + song catalogue → star schema, query tables and reports."""
