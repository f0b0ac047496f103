"""Column expressions for the business rules and text scoring."""
