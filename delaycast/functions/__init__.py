"""Column builders: every function returns a JVM-side ``Column`` expression."""
