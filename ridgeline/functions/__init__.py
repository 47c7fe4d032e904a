"""Column expressions for the values, arrays and polygon rings of a site document."""
