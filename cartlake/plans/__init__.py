"""Layer and report plans composed from the operators."""
