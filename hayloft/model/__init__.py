"""The shop's data model: table definitions and shared business logic."""
