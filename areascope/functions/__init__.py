"""Column-to-Column scalar functions used by the jobs (all JVM-side)."""
