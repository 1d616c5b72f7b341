"""Column builders: scalar expressions shared by the operators."""
