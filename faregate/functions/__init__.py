"""Column expressions. All of them run inside the JVM unless their docstring says otherwise."""
