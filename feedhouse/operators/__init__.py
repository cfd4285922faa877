"""Schema-agnostic DataFrame transformations with no domain-specific logic."""
