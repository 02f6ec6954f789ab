"""Readers that turn raw inputs (sheets, JSON catalogs, listings, CSV) into tables."""
