"""Revenue-assurance controls. Each returns the exception rows that need investigation."""
