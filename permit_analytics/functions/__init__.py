"""Column expressions (JVM-side built-ins) and the small per-page HTML helpers used inside Arrow maps."""
