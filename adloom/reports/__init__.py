"""Reports on data in the unified schema, from a staging table or the star schema's serving view."""
