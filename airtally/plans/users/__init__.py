"""User table maintenance and reports on its change history."""
