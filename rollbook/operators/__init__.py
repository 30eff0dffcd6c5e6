"""Generic DataFrame operators, independent of the member schema."""
