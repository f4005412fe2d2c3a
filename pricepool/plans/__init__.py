"""End-to-end price jobs built from the operators."""
