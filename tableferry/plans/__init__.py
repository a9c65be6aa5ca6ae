"""Migration plans: definition, generation and compilation to projections."""
