"""Column expressions (JVM-side, codegen-friendly) and the executor-side HTML helper."""
