"""Value-level rules as native column expressions."""
