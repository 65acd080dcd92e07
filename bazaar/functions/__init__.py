"""Column expressions used across the jobs; all run JVM-side in codegen."""
