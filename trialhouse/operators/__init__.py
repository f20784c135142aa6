"""Generic DataFrame operators, independent of the clinical trials domain."""
