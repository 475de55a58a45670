"""Column expressions for business rules, time handling, canonical JSON, hashing and masking."""
