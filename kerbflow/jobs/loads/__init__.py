"""Initial table loads: constraint-validated, atomic per unit, or bulk."""
