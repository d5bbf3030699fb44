"""End-to-end plans: typed tables, enlargement, star schema, reports, layouts, publishing."""
