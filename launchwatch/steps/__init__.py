"""The application's business logic, expressed as DataFrame transformations."""
