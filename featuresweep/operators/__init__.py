"""DataFrame operators that return DataFrames or small fitted objects without writing output."""
