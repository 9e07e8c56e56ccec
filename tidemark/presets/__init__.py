"""Schemas, limits and validation rules for the New York deployment. Only these need replacing for another city."""
