"""The tables behind the pages, each a function of input DataFrames."""
