"""Domain logic, implemented as DataFrame transformations."""
