"""Column expressions for lossless JSON, comma-separated lists, identifiers, UTF-8 and UTC times."""
