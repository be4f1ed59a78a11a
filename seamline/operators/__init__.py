"""Generic table operators built from DataFrame primitives."""
