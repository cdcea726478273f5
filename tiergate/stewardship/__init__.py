"""Data stewardship: review prioritization, repair suggestions and entity resolution."""
