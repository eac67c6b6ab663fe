"""Reading, migrating, versioning and exporting tables."""
