"""Column expressions shared by the jobs: JSON field access, number, decimal,
time and text conversions.  Each returns a ``Column`` so Catalyst sees and
optimises the whole plan; none is a Python UDF."""
