"""Generic DataFrame operators, independent of the rates and production domains."""
