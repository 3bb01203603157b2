"""DataFrame-to-DataFrame operators.  Each takes DataFrames (and arguments that default to
the product's thresholds) and returns a lazy DataFrame; nothing here triggers an action
unless its docstring says so."""
