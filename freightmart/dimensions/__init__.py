"""Building, versioning and looking up the dimensions of the star schema."""
